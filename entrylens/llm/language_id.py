"""Language identification using a byte-level recurrent neural network."""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.llm.arrays import (
    lengths_to_offsets,
    to_bytes,
    to_structs,
    split_into_windows,
)
from entrylens.llm.gru import ByteTagger, pad_sequences, train
from entrylens.llm.workers import apply_in_slices

UNDETERMINED = "und"

# Texts are split into consecutive windows of this size, so even a single long text can be processed in parallel.
WINDOW_BYTES = 64
EXCERPT_CHARS = 1024

_WINDOWS_PER_PASS = 512
_WINDOWS_PER_UPDATE = 64
_FIRST_RATE, _LAST_RATE = 0.03, 0.002


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained byte tagger and the languages that its labels map to."""

    languages: tuple[str, ...]
    tagger: ByteTagger

    def identify(self, text: Column) -> Column:
        """Return a struct of the most likely language, `lang_pred`, and its mean per-byte probability, `score`.

        Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
        Ties resolve to the language that sorts first. Each prediction depends only on the row's own text.
        """
        valid_text = F.when(
            _has_letter(text) & F.lit(bool(self.languages)), text.cast("string")
        )
        return apply_in_slices(
            self._identify, "lang_pred string, score double", valid_text
        )

    def is_confident(self, text: Column, min_score: float = 0.5) -> Column:
        """Return whether the score of the predicted language exceeds `min_score`."""
        return self.identify(text)["score"] > min_score

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        content, offsets = to_bytes(texts)
        text_indices, lengths = split_into_windows(np.diff(offsets), WINDOW_BYTES)
        starts = lengths_to_offsets(lengths)[:-1]
        prob_sums = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_PASS):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
            byte_probs = self.tagger.probabilities(
                pad_sequences(content, starts[batch_slice], lengths[batch_slice])
            )
            np.add.at(
                prob_sums[:, 1:], text_indices[batch_slice], byte_probs.sum(axis=0).T
            )
        return to_structs(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                prob_sums.argmax(axis=1)
            ),
            score=np.minimum(
                1, prob_sums.max(axis=1) / np.maximum(1, np.diff(offsets))
            ),
        )


def fit_language_identifier(
    documents: DataFrame,
    max_examples: int = 8000,
    units: int = 16,
    updates: int = 300,
    text_column: str = "text",
    language_column: str = "lang",
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a network with `units` hidden units per direction for `updates` steps. Increase both for many languages.

    Training uses at most `max_examples` documents, sampled by text hash and roughly balanced across languages. Long
    documents contribute one excerpt at a hash-derived offset. Rows with no language or no letters are ignored.
    The result does not depend on row order.
    """
    labelled = documents.select(
        F.col(language_column).cast("string").alias("language"),
        F.col(text_column).cast("string").alias("text"),
    )
    examples = _sample_excerpts(
        labelled.filter(F.col("language").isNotNull()), max_examples
    ).toArrow()
    examples = examples.sort_by([("language", "ascending"), ("excerpt", "ascending")])
    languages, language_counts = np.unique(
        examples["language"].to_numpy(), return_counts=True
    )
    rng = np.random.default_rng(seed)
    tagger = ByteTagger.untrained(len(languages), units, rng)
    if len(languages) > 1:
        batches = _iter_training_batches(
            examples["excerpt"].combine_chunks(), language_counts, rng
        )
        tagger = train(tagger, batches, np.linspace(_FIRST_RATE, _LAST_RATE, updates))
    return LanguageIdentifier(tuple(languages), tagger)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_excerpts(labelled: DataFrame, limit: int) -> DataFrame:
    """Take a stratified sample of excerpts with an equal quota per language, filtering by hash during the scan."""
    language_counts = (
        labelled.groupBy("language")
        .count()
        .orderBy(F.desc("count"), "language")
        .take(limit)
    )
    fractions = {
        language: limit / len(language_counts) / count
        for language, count in language_counts
    }
    fraction = F.try_element_at(
        F.from_json(F.lit(json.dumps(fractions)), "map<string, double>"), "language"
    )
    text_hash = F.xxhash64("text")
    start = 1 + F.pmod(
        text_hash, F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
    ).cast("int")
    return (
        labelled.filter(
            (F.abs(text_hash / 2.0**63) <= fraction) & _has_letter(F.col("text"))
        )
        .select("language", F.substring("text", start, EXCERPT_CHARS).alias("excerpt"))
        .distinct()
        .orderBy(F.xxhash64("excerpt"), "language")
        .limit(limit)
    )


def _iter_training_batches(
    excerpts: pa.Array, language_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, sampling languages uniformly. `excerpts` must be sorted by language."""
    content, offsets = to_bytes(excerpts)
    while True:
        labels = rng.integers(len(language_counts), size=_WINDOWS_PER_UPDATE)
        indices = lengths_to_offsets(language_counts)[labels] + rng.integers(
            language_counts[labels]
        )
        sizes = offsets[indices + 1] - offsets[indices]
        lengths = np.minimum(
            sizes, rng.integers(1, 4 * WINDOW_BYTES, len(labels)).clip(max=WINDOW_BYTES)
        )
        yield pad_sequences(
            content, offsets[indices] + rng.integers(sizes - lengths + 1), lengths
        ), labels
