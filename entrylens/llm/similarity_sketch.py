"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np
import pyarrow as pa
import xxhash

from entrylens.llm.arrays import (
    split_lowercase_words,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

EMPTY_BIN = np.iinfo(np.uint64).max

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

# Number of low bits in a bin that store the hash value. The high bits store the pass index.
_VALUE_BITS = 40


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `width` lowercase words.

    A text with fewer than `width` words produces a single shingle. Null texts and texts without words produce none.
    """
    words, codes, lengths = split_lowercase_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(words),
    )
    # Pad each text with zeros so that shingles do not cross text boundaries.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hashes[codes]
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        shingles = _mix_hash(shingles + padded[shift : shift + len(shingles)])
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return [
        _dedupe_sorted(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def sketch_sets(sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Return a row of `num_bins` values per set. The per-bin collision probability equals the Jaccard similarity.

    Each of the first `num_bins` passes hashes every element to a bin, which keeps the minimum value from the earliest
    pass. Each of the next `num_bins` passes assigns all elements to one fixed bin, so only empty sets have empty bins.
    A set stops early once its bins are full, typically after one pass for large sets. This approximates sampling
    without replacement, and the fraction of matching bins obeys Chernoff bounds, as with independent MinHashes.
    """
    sketches = np.full((len(sets), num_bins), EMPTY_BIN)
    sizes = np.array([len(elements) for elements in sets])
    elements, set_indices, active_sets = (
        np.concatenate(sets),
        lengths_to_parent_indices(sizes),
        np.flatnonzero(sizes),
    )
    for pass_index in range(2 * num_bins):
        hashes = _mix_hash(elements + np.uint64((pass_index + 1) * _INCREMENT % 2**64))
        bin_indices = (
            ((hashes >> _VALUE_BITS) * num_bins >> 64 - _VALUE_BITS).view(np.int64)
            if pass_index < num_bins
            else pass_index - num_bins
        )
        values = hashes & (1 << _VALUE_BITS) - 1 | pass_index << _VALUE_BITS
        np.minimum.at(
            sketches.reshape(-1), set_indices * num_bins + bin_indices, values
        )
        has_empty_bin = (sketches[active_sets] == EMPTY_BIN).any(axis=1)
        if not has_empty_bin.any():
            break
        is_active = np.repeat(has_empty_bin, sizes[active_sets])
        elements, set_indices, active_sets = (
            elements[is_active],
            set_indices[is_active],
            active_sets[has_empty_bin],
        )
    return sketches


def band_buckets(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into `num_bands` equal LSH bands and hash each band, with its index, to a bucket."""
    buckets = _mix_hash(np.arange(1, num_bands + 1, dtype=np.uint64))
    for values in sketches.reshape(len(sketches), num_bands, -1).transpose(2, 0, 1):
        buckets = _mix_hash(buckets + values)
    return buckets


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(_FIRST_MULTIPLIER)
    values = (values ^ values >> 27) * np.uint64(_SECOND_MULTIPLIER)
    return values ^ values >> 31


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
