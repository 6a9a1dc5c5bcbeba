"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a sequence.

A batch is an array of symbols with one sequence per column, padded at the end with `PADDING`.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class _Step(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteTagger(NamedTuple):
    """GRU weights. `inputs` is indexed by (direction, gate, symbol, hidden unit) and also serves as the bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def untrained(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteTagger":
        inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
        # Bias the update gate so the hidden state changes slowly at first and never changes on padding.
        inputs[:, _UPDATE] -= 0.5
        inputs[:, _UPDATE, PADDING] = -1000
        recurrent = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_labels, hidden_size))
        return cls(
            *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by (position, label, sequence), with 0 at padded positions."""
        return self._label(
            symbols, [self._run(symbols, direction) for direction in range(2)]
        )

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> "ByteTagger":
        """Compute the gradient of the mean cross-entropy over all positions by backpropagation through time."""
        steps_by_direction = [
            list(self._run(symbols, direction)) for direction in range(2)
        ]
        is_byte = symbols != PADDING
        d_logits = self._label(symbols, steps_by_direction)
        d_logits[:, labels, np.arange(len(labels))] -= is_byte
        d_logits /= is_byte.sum()
        gradients_by_direction = [
            self._backpropagate(
                direction,
                steps_by_direction[direction],
                symbols[order],
                d_logits[order],
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return ByteTagger(*map(np.stack, zip(*gradients_by_direction)))

    def _run(self, symbols: np.ndarray, direction: int) -> Iterator[_Step]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], inputs.shape[-1]), inputs.dtype)
        for step_symbols in symbols[_DIRECTIONS[direction]]:
            input_proj = inputs.take(step_symbols, axis=1)
            hidden_proj = state @ recurrent
            # Compute sigmoid(2x) of the summed projections in place as (tanh(x) + 1) / 2.
            gates = input_proj[:_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate = np.tanh(
                input_proj[_CANDIDATE] + gates[_RESET] * hidden_proj[_CANDIDATE]
            )
            prev_state = state
            state = state + gates[_UPDATE] * (candidate - state)
            yield _Step(
                prev_state,
                gates[_UPDATE],
                gates[_RESET],
                hidden_proj[_CANDIDATE],
                candidate,
                state,
            )

    def _label(
        self, symbols: np.ndarray, steps_by_direction: list[Iterable[_Step]]
    ) -> np.ndarray:
        logits = np.zeros(
            (symbols.shape[0], self.outputs.shape[1], symbols.shape[1]),
            self.outputs.dtype,
        )
        for outputs, order, steps in zip(self.outputs, _DIRECTIONS, steps_by_direction):
            for step_logits, step in zip(logits[order], steps):
                step_logits += outputs @ step.state.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((symbols != PADDING) / exp_logits.sum(axis=1))[:, None]

    def _backpropagate(
        self,
        direction: int,
        steps: list[_Step],
        symbols: np.ndarray,
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        recurrent = self.recurrent[direction]
        outputs = self.outputs[direction]
        d_recurrent = np.zeros_like(recurrent)
        d_outputs = np.zeros_like(outputs)
        d_state = np.zeros_like(steps[0].state)
        d_input_proj = np.zeros((3, len(steps), *d_state.shape), d_state.dtype)
        for t, step in reversed(list(enumerate(steps))):
            d_outputs += d_logits[t] @ step.state
            d_state += d_logits[t].T @ outputs
            d_candidate = d_state * step.update * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.candidate - step.before)
                * 2
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
            d_input_proj[:, t] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * step.reset])
            d_recurrent += step.before.T @ d_hidden_proj
            d_state = d_state * (1 - step.update) + (
                d_hidden_proj @ recurrent.transpose(0, 2, 1)
            ).sum(axis=0)
        d_inputs = np.zeros_like(self.inputs[direction])
        flat_indices = (
            symbols.reshape(-1, 1) * d_state.shape[1] + np.arange(d_state.shape[1])
        ).ravel()
        for gate in range(3):
            np.add.at(
                d_inputs[gate].reshape(-1), flat_indices, d_input_proj[gate].ravel()
            )
        return d_inputs, d_recurrent, d_outputs


def train(
    tagger: ByteTagger,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> ByteTagger:
    """Run one Adam step per learning rate and (symbols, labels) batch, clipping the global gradient norm to 1."""
    tagger = ByteTagger(*(weights.copy() for weights in tagger))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
        gradients = tagger.gradients(*batch)
        clip_divisor = max(
            1.0, float(np.sqrt(sum((gradient**2).sum() for gradient in gradients)))
        )
        for weights, gradient, m, v in zip(
            tagger, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / clip_divisor - m)
            v += 0.01 * ((gradient / clip_divisor) ** 2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return tagger


def pad_sequences(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Gather the byte ranges with the given starts and lengths into a padded array, one sequence per column."""
    time_steps = np.arange(lengths.max())[:, None]
    return np.where(
        time_steps < lengths,
        data.take(starts + time_steps, mode="clip"),
        np.intp(PADDING),
    )
