"""Character-level variable-order Markov models for short texts, with Witten-Bell smoothing.

Non-ASCII characters are treated as their UTF-8 bytes. Each n-gram (a character and up to six preceding ones) is packed
into one integer: a leading 1, then one byte per character, with the most recent last. The most frequent contexts are
sent to every task. The rest grow with the training data, so they stay in a DataFrame from which each block of texts
looks up the weights it needs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrylens.llm.arrays import (
    lengths_to_parent_indices,
    concat_ranges,
    iter_slices,
    to_bytes,
)
from entrylens.llm.frequent import most_frequent
from entrylens.llm.workers import apply_in_slices, ship_package
from entrylens.runtime import materialise, materialise_with_metrics

MAX_ORDER = 6

# Start and end sentinels, using bytes that never occur in UTF-8.
_BEGIN, _END = 0xFE, 0xFF
_ALPHABET = 256
_SLICE_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class _Weights:
    """Lookup by sorted `keys`: n-grams map to discounted probabilities, and negated contexts to backoff weights."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def from_rows(cls, rows: pa.Table) -> "_Weights":
        rows = rows.sort_by("key")
        return cls(rows["key"].to_numpy(), rows["weight"].to_numpy())

    def of(self, keys: np.ndarray, missing: float | np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.where(
            np.append(self.keys, 0)[indices] == keys,
            np.append(self.values, 0)[indices],
            missing,
        )


@dataclass(frozen=True)
class MarkovModel:
    """A trained model with in-memory weights for the `common` contexts and a DataFrame for any `others`."""

    order: int
    common: _Weights
    others: DataFrame | None

    def with_mean_log_likelihood(
        self, df: DataFrame, text: Column, output_column: str
    ) -> DataFrame:
        """Add `output_column` with the mean natural log probability of the text's characters and end sentinel.

        Null texts are treated as empty.
        """
        order, common = self.order, self.common
        score_texts = partial(_mean_log_likelihoods, order, common)
        if self.others is None:
            return df.withColumn(
                output_column, apply_in_slices(score_texts, "double", text)
            )

        def get_lookup_keys(block: pa.Table) -> pa.Table:
            return _get_missing_keys(order, common, block)

        def score_block(block: pa.Table, block_weights: pa.Table) -> pa.Table:
            scores = score_texts(
                block["text"].combine_chunks(), _Weights.from_rows(block_weights)
            )
            return pa.table({"row": block["row"], "score": scores})

        texts = df.select(
            F.struct("*").alias("row"),
            text.alias("text"),
            F.monotonically_increasing_id().alias("id"),
        )
        block_id = apply_in_slices(
            _assign_block_ids, "long", F.col("text"), F.col("id")
        )
        texts = materialise(
            texts.select("row", "text", block_id.alias("block")), "blocks"
        )
        lookup_keys = (
            texts.select("block", "text")
            .groupBy("block")
            .applyInArrow(get_lookup_keys, "block long, key long")
        )
        block_weights = lookup_keys.join(self.others, "key").select(
            "block", "key", "weight"
        )
        schema = texts.select("row", F.lit(None).cast("double").alias("score")).schema
        scored = (
            texts.groupBy("block")
            .cogroup(block_weights.groupBy("block"))
            .applyInArrow(score_block, schema)
        )
        return scored.select("row.*", F.col("score").alias(output_column))


def fit_markov_model(
    texts: DataFrame, order: int, min_context_count: int, max_broadcast_weights: int
) -> MarkovModel:
    """Fit a model on the n-gram counts of a single-column DataFrame, with contexts of up to `order` characters.

    The effective order depends on the data: a context is used only if it occurs at least `min_context_count` times,
    and all n-grams of such contexts are kept. Up to `max_broadcast_weights` weights are sent to every task; this
    limit does not affect the likelihoods.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    ship_package(texts.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[0], _SLICE_BYTES):
                for ngrams in _extract_ngrams(batch[0][row_slice], order)[1]:
                    yield pa.record_batch(
                        list(np.unique(ngrams, return_counts=True)),
                        names=["gram", "count"],
                    )

    counts = (
        texts.mapInArrow(count_ngrams, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    context_window = Window.partitionBy(F.shiftright("gram", 8))
    context_count = F.sum("count").over(context_window)
    n_successors = F.count("*").over(context_window)
    counts = counts.withColumns(
        {
            "seen": context_count,
            "followers": n_successors,
            "first": F.min("gram").over(context_window),
        }
    )
    denominator = F.col("seen") + F.col("followers")
    ngram_prob = F.struct(
        F.col("gram").alias("key"), (F.col("count") / denominator).alias("weight")
    )
    backoff = F.struct(
        (-F.shiftright("gram", 8)).alias("key"),
        (F.col("followers") / denominator).alias("weight"),
    )
    entries = F.when(
        F.col("gram") == F.col("first"), F.array(ngram_prob, backoff)
    ).otherwise(F.array(ngram_prob))
    weights = counts.filter(F.col("seen") >= min_context_count).select(
        F.inline(entries), F.col("seen").alias("count")
    )
    weights, (n_weights,) = materialise_with_metrics(weights, "grams", F.count("*"))
    common = most_frequent(weights, max_broadcast_weights).toArrow()
    rare = (
        weights.filter(F.col("count") < int(common["count"].to_numpy().min()))
        if len(common)
        else weights
    )
    return MarkovModel(
        order,
        _Weights.from_rows(common),
        rare.drop("count") if len(common) < n_weights else None,
    )


def _mean_log_likelihoods(
    order: int, common: _Weights, texts: pa.Array, block_weights: _Weights | None = None
) -> pa.Array:
    def get_weights(keys: np.ndarray, missing: float) -> np.ndarray:
        return common.of(
            keys, block_weights.of(keys, missing) if block_weights else missing
        )

    lengths, ngrams_by_order = _extract_ngrams(texts, order)
    probabilities = 1 / _ALPHABET
    for ngrams in ngrams_by_order:
        probabilities = (
            get_weights(ngrams, missing=0.0)
            + get_weights(-(ngrams >> 8), missing=1.0) * probabilities
        )
    return pa.array(
        np.bincount(lengths_to_parent_indices(lengths), np.log(probabilities)) / lengths
    )


def _assign_block_ids(texts: pa.Array, ids: pa.Array) -> pa.Array:
    """Split rows into blocks of bounded text size, using the id of each block's first row as the block id."""
    return pa.concat_arrays(
        [
            pa.repeat(ids[block.start], len(ids[block]))
            for block in iter_slices(texts, _BLOCK_BYTES)
        ]
    )


def _get_missing_keys(order: int, common: _Weights, block: pa.Table) -> pa.Table:
    """Return the keys a block must look up, deduplicated so that many identical texts do not create a hot key."""
    ngrams = np.concatenate(
        [
            np.unique(ngrams)
            for ngrams in _extract_ngrams(block["text"].combine_chunks(), order)[1]
        ]
    )
    ngrams = ngrams[np.isnan(common.of(-(ngrams >> 8), missing=np.nan))]
    keys = np.append(ngrams, -np.unique(ngrams >> 8))
    return pa.table({"block": pa.repeat(block["block"][0], len(keys)), "key": keys})


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each text's length, including the end sentinel, and the n-grams for each order from 0 to `order`."""
    content, offsets = to_bytes(texts)
    characters = np.insert(content, offsets[1:], _END).astype(np.int64)
    lengths = np.diff(offsets) + 1

    def iter_ngrams_by_order() -> Iterator[np.ndarray]:
        positions, packed = concat_ranges(0, lengths), 0
        for lookback in range(order + 1):
            packed = (
                packed
                | np.where(positions >= lookback, np.roll(characters, lookback), _BEGIN)
                << 8 * lookback
            )
            yield packed | 1 << 8 * (lookback + 1)

    return lengths, iter_ngrams_by_order()
