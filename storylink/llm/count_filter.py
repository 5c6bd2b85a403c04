"""A log-frequency Bloom filter: approximate counts in about two bytes per key.

A count is quantised to a level on a logarithmic scale, and its key is inserted once for each level
up to that one. A lookup probes successive levels until the first miss (Talbot and Osborne, 2007).
A level is never underestimated, and is overestimated by ``d`` with probability about ``p ** d``,
where ``p`` is the 1% false positive rate. An entry fits in one 64-bit cell, so a probe is one read.
"""

import numpy as np

from storylink.llm.arrays import GOLDEN_RATIO_64, mix_hash

BITS_PER_ENTRY = 12
_BITS_SET = 5
_LEVEL_BASE = 1.5
# Level i + 1 starts at _LEVEL_MIN_COUNTS[i] and decodes to the geometric midpoint of its range.
_LEVEL_MIN_COUNTS = np.unique(np.ceil(_LEVEL_BASE ** np.arange(100))).astype(np.int64)
COUNT_BY_LEVEL = np.concatenate(
    [[0], np.sqrt(_LEVEL_MIN_COUNTS[:-1] * (_LEVEL_MIN_COUNTS[1:] - 1.0))]
)


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_MIN_COUNTS, counts, "right")


def hash_to_slot(hashes: np.ndarray, n_slots: np.ndarray | int) -> np.ndarray:
    """Map hashes to slot indices, preserving their sort order."""
    return (hashes >> np.uint64(33)).astype(np.int64) * n_slots >> 31


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys and return its cells."""
    levels = quantise(counts)
    cells = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level] + GOLDEN_RATIO_64
        levels = levels[levels >= level]
        hashes = mix_hash(keys)
        np.bitwise_or.at(cells, hash_to_slot(hashes, len(cells)), _bit_masks(hashes))
    return cells


def probe_levels(
    cells: np.ndarray, keys: np.ndarray, firsts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its own filter of ``sizes`` cells at offset ``firsts``."""
    levels = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys))
    for level in range(1, len(COUNT_BY_LEVEL)):
        keys = keys + GOLDEN_RATIO_64
        hashes = mix_hash(keys)
        masks = _bit_masks(hashes)
        found = (
            cells[firsts[active] + hash_to_slot(hashes, sizes[active])] & masks == masks
        )
        keys, active = keys[found], active[found]
        if not len(active):
            break
        levels[active] = level
    return levels


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros(len(hashes), np.uint64)
    for shift in range(0, 6 * _BITS_SET, 6):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return masks
