"""SentencePiece encoding and decoding of full texts, backed by the tokenizers library."""

import os
import re
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from entrylens.llm.arrays import to_binaries, to_bytes, to_structs
from entrylens.llm.piece_model import METASPACE, IDENTITY_NORMALISER_SPEC, PieceModel
from entrylens.llm.word_cache import CACHED_WORDS, CutTexts, WordCache
from entrylens.llm.workers import apply_in_slices, ship_package

_SPACE = 0x20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceTokenizer:
    """Spark column functions for a SentencePiece model. The model file only needs to exist on the driver.

    Each Python worker encodes its batches on `num_threads` threads; set `spark.task.cpus` to match.
    """

    def __init__(
        self, spark: SparkSession, model_file: str, num_threads: int = 2
    ) -> None:
        model_proto = Path(model_file).read_bytes()
        PieceModel.parse(model_proto)
        ship_package(spark)
        self._setup = spark.sparkContext.broadcast((model_proto, num_threads))

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, without BOS or EOS tokens. Null or empty text yields an empty array."""
        codec_args = self._setup
        return apply_in_slices(
            lambda texts: _get_cached_codec(*codec_args.value).encode(texts),
            "array<int>",
            text.cast("string"),
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text.

        A null array yields null. Null and out-of-range ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        codec_args = self._setup

        @F.arrow_udf("string")
        def decode_batch(batch: pa.Array) -> pa.Array:
            return _get_cached_codec(*codec_args.value).decode(batch)

        return decode_batch(ids.cast("array<int>"))

    def encode_verified(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Encode each document and return its id, `ids`, `n_tokens`, and two validation flags for the full text.

        `parity` is true if the sentencepiece library produces the same normalised text and the same ids for each word.
        `round_trip` is true if the ids decode to exactly the input text. Null text is treated as empty. Rows are
        encoded independently, even with null or duplicate ids. Other columns are dropped.
        """
        codec_args = self._setup
        text = F.col(text_column).cast("string")
        schema = "ids array<int>, n_tokens long, parity boolean, round_trip boolean"
        encoded = apply_in_slices(
            lambda texts: _get_cached_codec(*codec_args.value).encode_verified(texts),
            schema,
            text,
        )
        encoded_documents = documents.select(
            F.col(id_column).alias("id"), encoded.alias("encoded")
        )
        return encoded_documents.select(F.col("id").alias(id_column), "encoded.*")


class PieceCodec:
    """Encodes and decodes Arrow arrays within a task, caching encoding and verification per distinct word."""

    def __init__(self, model_proto: bytes, num_threads: int = 1) -> None:
        os.environ.setdefault("RAYON_NUM_THREADS", str(num_threads))
        self._content = model_proto
        self._threads = num_threads
        self._model = PieceModel.parse(model_proto)
        self._normalising_steps, self._tokenizer = (
            self._model.normalising_steps(),
            self._model.tokenizer(),
        )
        self._by_word = self._model.keeps_words_apart()
        self._surfaces = pa.array([*map(self._model.surface, self._model.pieces), b""])
        capacity = CACHED_WORDS if self._by_word else 0
        self._plain, self._verified = WordCache(
            self._encode_words, capacity
        ), WordCache(self._verify_words, capacity)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._plain.encode(self._cut(self._normalised(texts)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids, skip_id = ids.values.fill_null(-1).to_numpy(), len(self._surfaces) - 1
        flat_ids, row_offsets = (
            np.where((flat_ids >= 0) & (flat_ids < skip_id), flat_ids, skip_id),
            ids.offsets.to_numpy(),
        )
        content, byte_offsets = to_bytes(self._surfaces.take(flat_ids))
        texts = [
            _decode_utf8(text[self._model.dummy_spaces(flat_ids[start:end]) :])
            for text, start, end in zip(
                to_binaries(content, byte_offsets[row_offsets]).to_pylist(),
                row_offsets,
                row_offsets[1:],
            )
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def encode_verified(self, texts: pa.Array) -> pa.StructArray:
        normalised = self._normalised(texts)
        flagged_ids = self._verified.encode(self._cut(normalised))
        flat_ids = flagged_ids.values.to_numpy()
        ids = pa.ListArray.from_arrays(
            flagged_ids.offsets, np.where(flat_ids < 0, ~flat_ids, flat_ids)
        )
        mismatch_offsets = np.searchsorted(
            np.flatnonzero(flat_ids < 0), flagged_ids.offsets.to_numpy()
        )
        return to_structs(
            ids=ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            parity=pc.and_(
                np.diff(mismatch_offsets) == 0,
                pc.equal(normalised, self._normalised_by_original(texts)),
            ),
            round_trip=pc.equal(self.decode(ids), texts.fill_null("")),
        )

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _original_for_words(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._content + IDENTITY_NORMALISER_SPEC
        )

    def _normalised_by_original(self, texts: pa.Array) -> pa.BinaryArray:
        normalised = map(
            self._original.normalize, texts.fill_null("").cast(pa.binary()).to_pylist()
        )
        return pc.replace_substring(pa.array(normalised, pa.binary()), METASPACE, " ")

    def _normalised(self, texts: pa.Array) -> pa.BinaryArray:
        """Normalise texts, replace metaspace markers with spaces, and add the dummy prefix if the model uses one."""
        texts = texts.fill_null("")
        for step in self._normalising_steps:
            texts = pa.array(map(step, texts.to_pylist()), pa.string())
        content, offsets = to_bytes(pc.replace_substring(texts, METASPACE, " "))
        if self._model.dummy_prefix:
            has_text = np.diff(offsets) > 0
            content = np.insert(content, offsets[:-1][has_text], _SPACE)
            offsets = offsets + np.append(0, np.cumsum(has_text))
        return to_binaries(content, offsets)

    def _cut(self, normalised: pa.BinaryArray) -> CutTexts:
        """Split texts before each run of spaces, if the model supports per-word encoding."""
        content, offsets = to_bytes(normalised)
        is_space = (content == _SPACE) & self._by_word
        return CutTexts.at(content, offsets, is_space & ~np.roll(is_space, 1))

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]

    def _verify_words(self, words: list[str]) -> list[list[int]]:
        """Encode words, flagging mismatches with the sentencepiece library by bitwise-inverting the word's ids."""
        pairs = zip(
            self._encode_words(words),
            self._original_for_words.encode(words, num_threads=self._threads),
        )
        return [
            ids if ids == expected else [~token_id for token_id in ids]
            for ids, expected in pairs
        ]


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte as SentencePiece does; Python would replace the whole sequence."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", content.decode(errors="surrogateescape"))


@lru_cache(maxsize=1)
def _get_cached_codec(model_proto: bytes, num_threads: int) -> PieceCodec:
    """Return this Python worker's codec, so that its word caches are reused across tasks."""
    return PieceCodec(model_proto, num_threads)
