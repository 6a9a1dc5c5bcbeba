"""A hidden Markov model using the scaled forward-backward algorithm (Rabiner, 1989), vectorized across sequences."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from entrylens.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Weight for interpolating each state's emissions with the overall symbol distribution, to avoid zero probabilities.
_SMOOTHING = 1e-3
_PSEUDO_COUNT = 0.01

# Approximate number of symbols whose forward variables are held in memory at once during training.
SPAN_SYMBOLS = 1 << 18


@dataclass(frozen=True)
class Hmm:
    """Initial, transition (from state, to state) and emission (symbol, state) probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def untrained(
        cls, symbol_counts: np.ndarray, num_states: int, rng: np.random.Generator
    ) -> "Hmm":
        """Initialize a model whose emissions are randomly perturbed symbol frequencies.

        Every second state favors self-transitions, so it captures languages and topics. The rest can learn word order.
        """
        emissions = (symbol_counts[:, None] + 1) * rng.lognormal(
            0, 1, (len(symbol_counts), num_states)
        )
        transitions = rng.lognormal(0, 1, (num_states, num_states)) + np.diag(
            np.arange(num_states) % 2 * 6 * num_states
        )
        return cls.from_counts(np.vstack([np.ones(num_states), transitions, emissions]))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Hmm":
        """Run the Baum-Welch M-step on counts in the layout returned by `expected_counts`."""
        start, transitions, emissions = np.split(
            counts + _PSEUDO_COUNT, [1, 1 + counts.shape[1]]
        )
        unigram_probs = emissions.sum(axis=1, keepdims=True) / emissions.sum()
        return cls(
            start[0] / start.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            (1 - _SMOOTHING) * emissions / emissions.sum(axis=0)
            + _SMOOTHING * unigram_probs,
        )

    def zero_counts(self) -> np.ndarray:
        """Return zeroed counts: a column per state, with a start row, a row per previous state and a row per symbol."""
        return np.zeros(
            (1 + len(self.transitions) + len(self.emissions), len(self.start))
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each concatenated sequence, marginalized over all state paths."""
        indices, batch_sizes = _time_major_indices(lengths)
        scales = np.empty(len(symbols))
        for step, _, _, scale in self._forward(
            symbols[indices], batch_sizes, self.start[None]
        ):
            scales[step] = scale
        return np.bincount(
            lengths_to_parent_indices(lengths)[indices], np.log10(scales), len(lengths)
        )

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, span_size: int = SPAN_SYMBOLS
    ) -> np.ndarray:
        """Run the Baum-Welch E-step. The counts use the `zero_counts` layout and can be summed across batches.

        The result is exact for sequences of any length: the state priors are checkpointed about every `span_size`
        symbols, and the backward pass recomputes each span's forward variables from its checkpoint.
        """
        indices, batch_sizes = _time_major_indices(lengths)
        offsets = lengths_to_offsets(batch_sizes)[:-1]
        splits = np.flatnonzero(np.diff(offsets // span_size)) + 1
        spans = list(
            zip(
                np.split(symbols[indices].astype(np.intp), offsets[splits]),
                np.split(batch_sizes, splits),
            )
        )
        checkpoints = [self.start[None]]
        for span_symbols, batch_sizes in spans[:-1]:
            _, alpha, _, _ = deque(
                self._forward(span_symbols, batch_sizes, checkpoints[-1]), maxlen=1
            ).pop()
            checkpoints.append(alpha @ self.transitions)

        transition_weights = np.zeros_like(self.transitions)
        emission_counts = np.zeros(self.emissions.shape[::-1])
        backward_message = np.zeros((0, len(self.start)))
        for (span_symbols, batch_sizes), prior in zip(
            reversed(spans), reversed(checkpoints)
        ):
            posteriors = np.empty((len(self.start), len(span_symbols)))
            for step, alpha, emission_probs, scale in reversed(
                list(self._forward(span_symbols, batch_sizes, prior))
            ):
                beta = np.ones_like(alpha)
                beta[: len(backward_message)] = backward_message @ self.transitions.T
                transition_weights += (
                    alpha[: len(backward_message)].T @ backward_message
                )
                posteriors[:, step] = (alpha * beta).T
                backward_message = emission_probs * beta / scale[:, None]
            for state_counts, weights in zip(emission_counts, posteriors):
                state_counts += np.bincount(span_symbols, weights, len(self.emissions))
        return np.vstack(
            [
                posteriors[:, : batch_sizes[0]].sum(axis=1),
                transition_weights * self.transitions,
                emission_counts.T,
            ]
        )

    def _forward(
        self, symbols: np.ndarray, batch_sizes: np.ndarray, prior: np.ndarray
    ) -> Iterator[tuple[slice, *tuple[np.ndarray, ...]]]:
        """Yield each time step's symbol slice, normalized forward variables, emission probabilities and scales."""
        ones, offset = np.ones_like(self.start), 0
        for batch_size in batch_sizes.tolist():
            step = slice(offset, offset + batch_size)
            offset = offset + batch_size
            emission_probs = self.emissions.take(symbols[step], axis=0)
            alpha = prior[:batch_size] * emission_probs
            scale = alpha @ ones
            alpha /= scale[:, None]
            yield step, alpha, emission_probs, scale
            prior = alpha @ self.transitions


def _time_major_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol indices in time-major order and the number of active sequences at each time step.

    Sequences are sorted longest first, so the active ones are always a prefix of those at the previous step.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    return (
        starts[concat_ranges(0, batch_sizes)] + lengths_to_parent_indices(batch_sizes),
        batch_sizes,
    )
