"""Ragged array helpers for vectorized processing of the flattened bytes or words of many texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Its temporary arrays are roughly ten times as large.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_into_windows(
    lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into consecutive windows of up to `window_size`, returning their parent indices and lengths."""
    window_counts = -(-lengths // window_size)
    parent_indices = lengths_to_parent_indices(window_counts)
    return parent_indices, np.minimum(
        window_size,
        lengths[parent_indices] - window_size * concat_ranges(0, window_counts),
    )


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each at most `max_bytes` or a single oversized value.

    Unused memory is released to the OS after each slice, since the worker stays alive alongside the executor JVM.
    """
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        pa.default_memory_pool().release_unused()
        start = end


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binaries(elements: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of the elements between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * elements.itemsize),
        pa.py_buffer(elements),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from the elements between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array with one struct per row of the given columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace.

    Return the vocabulary, the vocabulary index of every word, and the word count of each text.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    return (
        encoded.dictionary,
        codes[is_word],
        np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]),
    )
