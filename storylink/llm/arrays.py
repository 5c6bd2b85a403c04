"""Vectorised byte, word and hash operations on batches of texts, for use inside Arrow tasks."""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about a dozen times the text size, and are fastest when they fit in cache.
BLOCK_BYTES = 1 << 19
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)

# Lookup tables that flag which byte values are part of a word.
NOT_WHITE_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ASCII_ALPHANUMERIC = bytes(bytes([value]).isalnum() for value in range(256))
ALPHANUMERIC = ASCII_ALPHANUMERIC[:128] + b"\x01" * 128


def block_ranges(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``block_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = run_starts((np.cumsum(sizes) - sizes) // block_bytes)
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(texts)]))


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about ``block_bytes`` in the ``text`` column."""
    for batch in batches:
        for row_slice in block_ranges(batch["text"], block_bytes):
            yield batch[row_slice]


def groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Group batches already sorted by ``column``, streaming each key's rows as batch slices."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
            yield from (
                batch[start:end] for start, end in itertools.pairwise([0, *ends])
            )

    return itertools.groupby(iter_runs(), lambda run: run[column][0].as_py())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[run_starts(sorted_values)]


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the inverse indices, shaped like the input.

    Sorting values is much faster than argsort, so each index is packed into its hash's low bits.
    """
    flat = hashes.ravel()
    mask = np.uint64((1 << len(flat).bit_length()) - 1)
    order = (np.sort(flat & ~mask | np.arange(len(flat), dtype=np.uint64)) & mask).view(
        np.int64
    )
    sorted_hashes = flat[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = flat[order]
    starts = run_starts(sorted_hashes)
    inverse = np.empty(len(flat), np.int64)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(flat))
    )
    return sorted_hashes[starts], inverse.reshape(hashes.shape)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def lookup_indices(unique_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``unique_keys``, or -1 if it is missing."""
    return pd.Index(unique_keys).get_indexer(values)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def chain(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine the hash of each word sequence with the hash of its next word."""
    return mix_hash(sequences * GOLDEN_RATIO_64 + words)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each group of ``values`` into a binary value. Unpack with ``to_bytes`` and a view."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte sliding window at each offset as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


class Words(NamedTuple):
    """Words as byte spans of ``data``. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        windows = uint64_windows(self.data)
        hashes = mix_hash(
            windows[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        group_idx, chunk_idx = expand_group_indices((self.lengths[long_words] - 1) // 8)
        word_idx = long_words[group_idx]
        chunk_offsets = 8 * (chunk_idx + 1)
        chunk_lengths = np.minimum(self.lengths[word_idx] - chunk_offsets, 8)
        chunks = (
            windows[self.starts[word_idx] + chunk_offsets]
            & _BYTE_PREFIX_MASKS[chunk_lengths]
        )
        np.add.at(
            hashes, word_idx, chain(mix_hash(chunks), chunk_offsets.astype(np.uint64))
        )
        return chain(hashes, self.lengths.astype(np.uint64))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Codes are collision-free but only valid in this block."""
        word_idx, pos = expand_group_indices(self.lengths)
        words = to_binary(
            self.data[self.starts[word_idx] + pos], sizes_to_offsets(self.lengths)
        )
        return words.dictionary_encode().indices.to_numpy().astype(np.uint64)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
    """Split each text into ASCII-lowercased runs of ``word_bytes``. Null texts have no words."""
    lowered = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = to_bytes(pc.binary_join_element_wise(lowered, "", " "))
    is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    return Words(data, starts, ends - starts, np.searchsorted(starts, offsets))
