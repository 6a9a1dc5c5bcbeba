"""Word-level token cache that avoids re-tokenising repeated words."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from entrylens.llm.arrays import to_binaries, to_lists

# Cache capacity per Python worker, at about 50 bytes per word.
CACHED_WORDS = 1_000_000

_WORDS_PER_CALL = 8192
_IDS = pa.list_(pa.int32())


@dataclass(frozen=True)
class CutTexts:
    """Pre-tokenised texts, split into words at boundaries that no token spans."""

    words: pa.DictionaryArray
    first_words: np.ndarray

    @classmethod
    def at(
        cls, text_bytes: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> "CutTexts":
        """Split the texts before each byte flagged in the `is_word_start` mask."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return cls(
            to_binaries(text_bytes, word_offsets).dictionary_encode(),
            np.searchsorted(word_offsets, offsets),
        )


class WordCache:
    """Cache of token IDs by word. On overflow, evicts the least frequently used words down to half capacity."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        capacity: int = CACHED_WORDS,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _IDS)
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: CutTexts) -> pa.ListArray:
        """Encode each text by concatenating the token IDs of its words."""
        cache_indices = self._places_of(texts.words.dictionary)
        ids_by_word = self._ids.take(cache_indices).take(texts.words.indices)
        self._uses[cache_indices] += 1
        if len(self._words) > self._capacity:
            top_indices = np.argsort(-self._uses, kind="stable")[: self._capacity // 2]
            self._words, self._ids, self._uses = (
                self._words.take(top_indices),
                self._ids.take(top_indices),
                self._uses[top_indices],
            )
        return to_lists(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[texts.first_words]
        )

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenising and inserting any cache misses."""
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        batches = (
            new_words[start : start + _WORDS_PER_CALL].cast(pa.string())
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = [
            pa.array(self._encode_words(batch.to_pylist()), _IDS) for batch in batches
        ]
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.concatenate([self._uses, np.zeros(len(new_words), np.int32)])
        return cache_indices
