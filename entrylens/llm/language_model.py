"""Document scoring with a hidden Markov language model whose vocabulary covers the entire training corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Frequent tokens have dedicated
emission symbols. All other tokens are emitted as their suffix class, a good indicator of language and part of speech.
Within a class, probability is distributed by word count with add-one smoothing, and an unseen word is treated as one
extra word of its class. This keeps the fixed-size part of the model small enough to broadcast, while the rare-word
counts, which grow with the corpus, stay in a DataFrame.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.llm import arrays
from entrylens.llm.frequent import most_frequent
from entrylens.llm.hmm import SPAN_SYMBOLS, Hmm
from entrylens.llm.workers import apply_in_slices, ship_package
from entrylens.runtime import materialise, materialise_with_metrics, staged_briefly

# Whitespace, so it cannot collide with a word.
END_TOKEN = "\n"

_SUFFIX_BYTES = 3
# A prime modulus, so every byte of a suffix affects its bucket.
_SUFFIX_BUCKETS = 4093
_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_others long, frequent_sum double, symbols_score double, others array<string>"


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent tokens, sorted by descending count. The first `own_symbols` have dedicated symbols.

    The remaining symbols are suffix classes covering all other words. `classes` maps each suffix bucket to its class,
    and `class_shares` holds each class's total of add-one smoothed word counts, plus one for an unseen word.
    """

    tokens: pa.Array
    counts: np.ndarray
    own_symbols: int
    classes: np.ndarray
    class_shares: np.ndarray

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(self.own_symbols + len(self.class_shares))

    def places_of(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's vocabulary index, or the vocabulary size if it is absent. `tokens` must be distinct."""
        matches = pc.index_in(self.tokens, tokens).fill_null(-1).to_numpy()
        vocab_indices = np.full(len(tokens), len(self.tokens))
        vocab_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        return vocab_indices

    def symbols_at(self, tokens: pa.Array, indices: np.ndarray) -> np.ndarray:
        """Return each token's emission symbol, given its vocabulary index."""
        return np.where(
            indices < self.own_symbols,
            indices,
            self.own_symbols + self.classes[_hash_suffixes(tokens)],
        )

    def symbols_of(self, texts: pa.Array) -> pa.BinaryArray:
        tokens, codes, lengths = _tokenize(texts)
        symbols = self.symbols_at(tokens, self.places_of(tokens)).astype(
            self.symbol_type
        )
        return arrays.to_binaries(symbols[codes], arrays.lengths_to_offsets(lengths))


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM with the `count` of every training `token` and the total and distinct token counts."""

    hmm: Hmm
    vocabulary: _Vocabulary
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, `n_tokens`, `n_known` (seen in training), `train_tokens`, `base_score` and `score`.

        `score` is the model's log10 probability of the whole text, and `base_score` is that of a unigram baseline
        with add-one smoothing. A null or empty text consists of the end token only. Rows are scored independently,
        even if their ids are null or duplicated. Other columns are dropped.
        """
        model = documents.sparkSession.sparkContext.broadcast(
            (self.hmm, self.vocabulary)
        )
        partial_scores = apply_in_slices(
            lambda texts: _score_texts(*model.value, texts),
            _PARTIAL_SCORE_SCHEMA,
            F.col(text_column).cast("string"),
        )
        scores = documents.select(
            F.col(id_column).alias("id"), partial_scores.alias("parts")
        ).select("id", "parts.*")
        scores = materialise(
            scores.withColumn("row", F.monotonically_increasing_id()), "scores"
        )
        scores = scores.join(self._sums_of_other_tokens(scores), "row", "left").fillna(
            0, ["other_known", "other_sum"]
        )

        smoothed_total = self.train_tokens + self.distinct_tokens + 1
        n_tokens = F.col("n_tokens")
        other_sum = F.col("other_sum")
        return scores.select(
            F.col("id").alias(id_column),
            n_tokens,
            (n_tokens - F.col("n_others") + F.col("other_known")).alias("n_known"),
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            (
                F.col("frequent_sum") + other_sum - n_tokens * log10(smoothed_total)
            ).alias("base_score"),
            (F.col("symbols_score") + other_sum).alias("score"),
        )

    def _sums_of_other_tokens(self, scores: DataFrame) -> DataFrame:
        """Look up the tokens missing from the broadcast vocabulary and aggregate their counts per row.

        Tokens that were frequent in training never reach this join. Skew from a token that is a hot key only in these
        rows is left to adaptive query execution, which can split it because both sides come directly from a shuffle.
        """
        known_tokens = scores.select("row", F.explode("others").alias("token")).join(
            self.counts, "token"
        )
        log_count_sum = F.sum(F.log10(F.col("count") + 1))
        return known_tokens.groupBy("row").agg(
            F.count("*").alias("other_known"), log_count_sum.alias("other_sum")
        )


def fit_language_model(
    documents: DataFrame,
    states: int = 12,
    iterations: int = 6,
    max_symbols: int = 32_768,
    max_broadcast_tokens: int = 400_000,
    text_column: str = "text",
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens and train the HMM with `iterations` Baum-Welch passes over the full corpus.

    In each pass, tasks compute expected counts and Spark sums them. Each text is one sequence, regardless of length.
    Up to `max_symbols` tokens that occur more than once get dedicated symbols alongside the suffix classes, and the
    counts of up to `max_broadcast_tokens` tokens are broadcast.

    Null texts are treated as empty, and duplicate rows are all counted. If the input is empty, every word is unknown.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    counts = texts.mapInArrow(_count_tokens, "token string, count long").groupBy(
        "token"
    )
    counts, (train_tokens, distinct_tokens) = materialise_with_metrics(
        counts.agg(F.sum("count").alias("count")),
        "token-counts",
        F.coalesce(F.sum("count"), F.lit(0)),
        F.count("*"),
    )
    top_tokens = most_frequent(counts, max_broadcast_tokens).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    frequencies = top_tokens["count"].to_numpy()
    symbol_counts = frequencies[frequencies > 1][:max_symbols]
    tokens = top_tokens["token"].combine_chunks()
    classes, class_counts, class_sizes = _build_rare_word_classes(
        counts, tokens[: len(symbol_counts)], symbol_counts
    )
    vocabulary = _Vocabulary(
        tokens, frequencies, len(symbol_counts), classes, class_counts + class_sizes + 1
    )

    hmm = Hmm.untrained(
        np.append(symbol_counts, class_counts), states, np.random.default_rng(seed)
    )
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)
    symbols = apply_in_slices(
        lambda texts: broadcast_vocabulary.value.symbols_of(texts),
        "binary",
        F.col("text"),
    )
    with staged_briefly(texts.select(symbols.alias("symbols")), "symbols") as sequences:
        for _ in range(iterations):
            hmm = Hmm.from_counts(
                _expected_counts(hmm, sequences, vocabulary.symbol_type)
            )
    broadcast_vocabulary.unpersist()
    return LanguageModel(hmm, vocabulary, counts, train_tokens, distinct_tokens)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize with `split_lowercase_words` and append the end token to each text."""
    words, codes, lengths = arrays.split_lowercase_words(texts)
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
    return tokens, np.insert(codes, np.cumsum(lengths), len(words)), lengths + 1


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's trailing bytes to a suffix bucket."""
    content, offsets = arrays.to_bytes(tokens)
    lengths = np.diff(offsets)
    packed = np.zeros(len(tokens), np.int64)
    for lookback in range(_SUFFIX_BYTES):
        in_bounds = lengths > lookback
        packed[in_bounds] |= (
            content[offsets[1:][in_bounds] - 1 - lookback].astype(np.int64)
            << 8 * lookback
        )
    return packed % _SUFFIX_BUCKETS


def _build_rare_word_classes(
    counts: DataFrame, symbol_tokens: pa.Array, symbol_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the class of each suffix bucket, and the total and distinct rare-word counts of each class.

    Rare words are those without a dedicated symbol. Class 0 covers the buckets with at most one such occurrence.
    """
    suffix_hash = apply_in_slices(
        lambda tokens: pa.array(_hash_suffixes(tokens)), "long", F.col("token")
    )
    totals = np.zeros((_SUFFIX_BUCKETS, 2), np.int64)
    by_suffix = (
        counts.select(suffix_hash.alias("ending"), "count")
        .groupBy("ending")
        .agg(F.sum("count"), F.count("*"))
    )
    for bucket, total_count, distinct_count in by_suffix.collect():
        totals[bucket] = total_count, distinct_count
    np.subtract.at(
        totals,
        _hash_suffixes(symbol_tokens),
        np.column_stack([symbol_counts, np.ones_like(symbol_counts)]),
    )
    is_repeated = totals[:, 0] > 1
    classes = np.cumsum(is_repeated) * is_repeated
    return (
        classes,
        np.bincount(classes, totals[:, 0]),
        np.bincount(classes, totals[:, 1]),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokenized = (
            _tokenize(batch["text"][row_slice])
            for row_slice in arrays.iter_slices(batch["text"])
        )
        counts = pa.concat_tables(
            pa.table({"token": tokens, "count": np.bincount(codes)})
            for tokens, codes, _ in tokenized
        )
        counts = (
            counts.filter(pc.field("count") > 0)
            .group_by("token", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from counts.rename_columns({"count_sum": "count"}).to_batches()


def _expected_counts(
    hmm: Hmm, sequences: DataFrame, symbol_type: np.dtype
) -> np.ndarray:
    state_columns = [f"state_{index}" for index in range(len(hmm.start))]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = hmm.zero_counts()
        for batch in batches:
            # Batch texts of similar length, since a time step costs about the same regardless of batch size.
            texts = batch["symbols"].take(
                pc.array_sort_indices(pc.binary_length(batch["symbols"]), "descending")
            )
            for row_slice in arrays.iter_slices(
                texts, SPAN_SYMBOLS * symbol_type.itemsize
            ):
                content, offsets = arrays.to_bytes(texts[row_slice])
                counts += hmm.expected_counts(
                    content.view(symbol_type), np.diff(offsets) // symbol_type.itemsize
                )
        row_indices = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [row_indices, *counts[row_indices].T], names=["row", *state_columns]
        )

    partial_counts = sequences.mapInArrow(
        count_partition,
        ", ".join(["row long", *(f"{name} double" for name in state_columns)]),
    )
    row_indices, *state_totals = (
        partial_counts.groupBy("row").sum(*state_columns).toArrow().columns
    )
    counts = hmm.zero_counts()
    counts[row_indices.to_numpy()] = np.column_stack(state_totals)
    return counts


def _score_texts(hmm: Hmm, vocabulary: _Vocabulary, texts: pa.Array) -> pa.StructArray:
    """Compute partial scores from the broadcast vocabulary. `others` lists the tokens that still need a lookup."""
    tokens, codes, lengths = _tokenize(texts)
    vocab_indices = vocabulary.places_of(tokens)
    text_indices = arrays.lengths_to_parent_indices(lengths)
    symbols = vocabulary.symbols_at(tokens, vocab_indices)
    is_missing = (vocab_indices == len(vocabulary.tokens))[codes]
    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)[vocab_indices]
    is_rare = vocab_indices >= vocabulary.own_symbols
    in_class_log_probs = np.zeros(len(tokens))
    class_totals = vocabulary.class_shares[symbols[is_rare] - vocabulary.own_symbols]
    in_class_log_probs[is_rare] = log_counts[is_rare] - np.log10(class_totals)
    log_likelihoods = hmm.log10_likelihoods(symbols[codes], lengths)
    missing_counts = np.bincount(text_indices[is_missing], minlength=len(lengths))
    return arrays.to_structs(
        n_tokens=lengths,
        n_others=missing_counts,
        frequent_sum=np.bincount(text_indices, log_counts[codes]),
        symbols_score=log_likelihoods
        + np.bincount(text_indices, in_class_log_probs[codes]),
        others=arrays.to_lists(
            tokens.take(codes[is_missing]), arrays.lengths_to_offsets(missing_counts)
        ),
    )
