"""Pack tokenised documents into fixed-length training sequences, splitting only documents that are too long."""

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from entrylens.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_slices,
    to_binaries,
    to_bytes,
)
from entrylens.llm.bin_completion import complete_bins
from entrylens.llm.word_cache import CutTexts, WordCache
from entrylens.llm.workers import ship_package
from entrylens.runtime import materialise_with_metrics

SEQUENCE_TOKENS = 2048

_SPACE = 0x20
# Lookup by UTF-8 lead byte: true if the character is guaranteed not to be whitespace.
_IS_VISIBLE = np.array(
    [byte > _SPACE and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append `eos_token_id`, and split it into chunks of at most `capacity` tokens.

    The first chunk holds the remainder and all later chunks are full. Returns the id, `piece` (zero-based chunk
    index), `start` (token offset in the document), `length`, and `ids` as little-endian unsigned 32-bit integers.

    Null or empty text yields one chunk containing only the EOS token. Rows are processed independently, even with
    null or duplicate ids, and other columns are dropped. `tokenizer_file` is in the tokenizers library's format and
    only needs to exist on the driver.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(tokenizer_json.value)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield _build_chunk_batch(
                    batch["id"][row_slice],
                    encoder.encode(batch["text"][row_slice]),
                    capacity,
                    eos_token_id,
                )

    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    schema = f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(chunk_batches, schema).withColumnRenamed("id", id_column)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_size: int = 16_384,
    search_budget: int = 20_000,
) -> DataFrame:
    """Bin-pack chunks into sequences of `capacity` tokens, assigning each row a `sequence_id` and an `offset`.

    Rows are hash-partitioned by position into pools of about `pool_size`, so each pool reflects the corpus's length
    distribution and no column value can cause skew. Each pool is packed by bin completion, evaluating at most
    `search_budget` candidate completions; the result is never worse than best fit. Chunks are contiguous within a
    sequence. Sequence ids are unique but not consecutive.

    Every row is placed, including duplicates, and empty input yields empty output. Existing `sequence_id` and
    `offset` columns are replaced; other columns are preserved. Raises ValueError if any `length` is null or outside
    the range 1 to `capacity`.
    """
    ship_package(chunks.sparkSession)
    indexed_chunks, (total_count, valid_count) = materialise_with_metrics(
        chunks.drop("sequence_id", "offset").withColumn(
            "sequence_id", F.monotonically_increasing_id()
        ),
        "pieces",
        F.count("*"),
        F.count_if(F.col("length").between(1, capacity)),
    )
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )
    num_pools = max(1, -(-total_count // pool_size))

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("sequence_id").drop_columns("sequence_id")
        sequence_indices, offsets = _compute_placements(
            pool["length"].to_pylist(), capacity, search_budget
        )
        sequence_ids = sequence_indices * num_pools + key[0].as_py()
        return pool.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = StructType(list(indexed_chunks.schema)).add("offset", "long")
    return indexed_chunks.groupBy(
        F.pmod(F.xxhash64("sequence_id"), F.lit(num_pools))
    ).applyInArrow(pack_pool, schema)


def build_packing_plan(
    documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Chunk and pack documents, replacing `ids` with the checksum `ids_crc32` to avoid shuffling tokens."""
    chunks = tokenize_and_chunk(documents, tokenizer_file, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(
    packed_chunks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Concatenate packed chunks into one row per `sequence_id`, with its `length` and `ids`.

    `piece_offsets` holds each chunk's start offset, for attention masks, and `piece_documents` its document id.
    """
    chunks = F.array_sort(
        F.collect_list(F.struct("offset", "ids", F.col(id_column).alias("document")))
    )
    return packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["offset"].alias("piece_offsets"),
        chunks["document"].alias("piece_documents"),
    )


class _Encoder:
    """Tokenizer wrapper that uses a per-word cache when that yields the same ids, and encodes whole texts otherwise."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cache = (
            WordCache(self._encode_each) if _splits_on_spaces(tokenizer) else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return pa.array(
                self._encode_each(texts.fill_null("").to_pylist()), pa.list_(pa.int32())
            )
        content, offsets = to_bytes(texts)
        starts_word = (content == _SPACE) & _IS_VISIBLE[np.roll(content, -1)]
        starts_word[offsets[offsets > 0] - 1] = False
        return self._cache.encode(CutTexts.at(content, offsets, starts_word))

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def _get_cached_encoder(tokenizer_json: str) -> _Encoder:
    """Return this Python worker's encoder, so that its word cache is reused across tasks."""
    return _Encoder(tokenizer_json)


def _splits_on_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether a space before a non-whitespace character always starts a token, regardless of preceding text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _build_chunk_batch(
    document_ids: pa.Array, tokens: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    ids = np.insert(tokens.values.to_numpy(), offsets[1:], eos_token_id).astype("<u4")
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // capacity)
    doc_indices = lengths_to_parent_indices(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    ends = token_counts[doc_indices] - capacity * (
        chunk_counts[doc_indices] - 1 - chunk_indices
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "id": document_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binaries(ids, lengths_to_offsets(lengths)),
        }
    )


def _compute_placements(
    lengths: list[int], capacity: int, search_budget: int
) -> np.ndarray:
    """Return the sequence index and offset of each chunk in a pool."""
    rows_by_length = defaultdict(list)
    for row_index, length in enumerate(lengths):
        rows_by_length[length].append(row_index)
    placements = np.zeros((2, len(lengths)), np.int64)
    for sequence_index, chunk_lengths in enumerate(
        complete_bins(lengths, capacity, search_budget)
    ):
        offset = 0
        for length in chunk_lengths:
            placements[:, rows_by_length[length].pop()] = sequence_index, offset
            offset += length
    return placements
