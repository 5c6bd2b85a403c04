"""Task-local shingling, signatures and verification for the Jaccard join, on bounded batches."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from storylink.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    chain,
    expand_group_indices,
    mix_hash,
    sorted_distinct,
    split_words,
)

# Minimum growth factor between consecutive size bands, so that most sets belong to only one.
_MIN_BAND_GROWTH = Fraction(3, 2)
# Use more segments than the pigeonhole principle requires, so a set can skip its most common ones.
_SPARE_SEGMENTS = 1.25
_COLUMNS_PER_PRODUCT = 4_096


@dataclass(frozen=True)
class Shingling:
    """Match texts whose sets of ``n_words``-word shingles meet a Jaccard similarity threshold.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``n_words``
    is a single shingle. A null text or one with no words is the empty set and matches nothing.
    """

    n_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        if self.n_words < 1 or not isinstance(self.threshold, Fraction | int):
            raise ValueError(
                "a shingle needs a word, and the threshold must be an exact fraction"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each shingle set's ``size`` and the number of size bands it belongs to."""
        sizes = np.bincount(self._hashed_sets(texts)[0], minlength=len(texts))
        return {
            "size": sizes,
            "n_bands": np.bincount(self._bands(sizes)[0], minlength=len(texts)),
        }

    def signatures(
        self, texts: pa.Array, include_deletions: bool
    ) -> dict[str, np.ndarray]:
        """Compute a ``signature`` for each ``segment`` of each shingle set, in each of its bands.

        A signature hashes all shingles in the segment (``whole``). ``include_deletions`` adds one
        for every single-shingle deletion. ``home`` distinguishes the set's own band from the one
        below. Matching sets differ in fewer than ``needed`` shingles, and ``n_segments`` is the
        band's segment count.
        """
        text_idx, hashes = self._hashed_sets(texts)
        sizes = np.bincount(text_idx, minlength=len(texts))
        member_text_idx, band, is_home = self._bands(sizes)
        max_size = self._band_starts[band + 1] - 1
        n_required = (
            self._max_distance(np.minimum(sizes[member_text_idx], max_size)) + 1
        )
        n_segments = np.ceil(
            _SPARE_SEGMENTS * (self._max_distance(max_size) + 1)
        ).astype(np.int64)

        shingle_member_idx, pos = expand_group_indices(sizes[member_text_idx])
        member_hashes = hashes[
            sizes_to_offsets(sizes)[member_text_idx][shingle_member_idx] + pos
        ]
        high_bits = (member_hashes >> np.uint64(33)).astype(np.int64)
        bucket = sizes_to_offsets(n_segments)[shingle_member_idx] + (
            high_bits * n_segments[shingle_member_idx] >> 31
        )
        member_idx, segment = expand_group_indices(n_segments)
        hash_sums = chain(
            mix_hash(band[member_idx].astype(np.uint64) + GOLDEN_RATIO_64),
            segment.astype(np.uint64),
        )
        np.add.at(hash_sums, bucket, mix_hash(member_hashes))
        n_whole = len(hash_sums)
        if include_deletions:
            hash_sums = np.concatenate(
                [hash_sums, hash_sums[bucket] - mix_hash(member_hashes)]
            )
            member_idx, segment = (
                np.concatenate([arr, arr[bucket]]) for arr in (member_idx, segment)
            )
        return {
            "text_no": member_text_idx[member_idx],
            "signature": hash_sums.view(np.int64),
            "home": is_home[member_idx],
            "needed": n_required.astype(np.int32)[member_idx],
            "n_segments": n_segments.astype(np.int32)[member_idx],
            "segment": segment.astype(np.int32),
            "whole": np.arange(len(hash_sums)) < n_whole,
        }

    def components(self, texts: pa.Array) -> np.ndarray:
        """Label each text with the lowest index in its connected component of matching texts."""
        return _label_components(self.links(texts) > 0)

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return the Jaccard similarity of each pair of texts, or 0 if it is below the threshold.

        Only off-diagonal entries are meaningful. Shingles are compared by their words, so hash
        collisions cannot affect the result.
        """
        words = split_words(texts)

        def encode_ngrams(prefixes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
            return pd.factorize(prefixes << np.uint64(32) | next_words)[0].astype(
                np.uint64
            )

        text_idx, shingles = self._shingles(
            words.bounds, words.codes() + np.uint64(1), encode_ngrams
        )
        entries = sorted_distinct(shingles.astype(np.int64) << 32 | text_idx)
        text_idx = entries & 0xFFFFFFFF
        shingles = entries >> 32
        sizes = np.bincount(text_idx, minlength=len(texts))
        intersection = _count_overlaps(text_idx, shingles, len(texts))
        union = sizes[:, None] + sizes - intersection
        meets_threshold = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return meets_threshold * intersection / np.maximum(union, 1)

    def _shingles(self, offsets: np.ndarray, words: np.ndarray, combine_fn) -> tuple:
        """Return the text index and value of every shingle, zero-padding short texts."""
        lengths = np.diff(offsets)
        text_idx, pos = expand_group_indices(
            np.maximum(lengths - self.n_words + 1, np.minimum(lengths, 1))
        )
        start = offsets[text_idx] + pos
        end = offsets[text_idx + 1]
        padded = np.concatenate([words, np.zeros(self.n_words, np.uint64)])
        values = padded[start]
        for step in range(1, self.n_words):
            values = combine_fn(values, padded[start + step] * (start + step < end))
        return text_idx, values

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and each text's distinct shingle hashes, ordered by text."""
        words = split_words(texts)
        text_idx, hashes = self._shingles(words.bounds, words.hashes(), chain)
        for text_hashes in np.split(hashes, np.flatnonzero(np.diff(text_idx)) + 1):
            text_hashes.sort()
        is_distinct = np.ones(len(hashes), bool)
        is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
        return text_idx[is_distinct], hashes[is_distinct]

    @cached_property
    def _band_starts(self) -> np.ndarray:
        growth = max(_MIN_BAND_GROWTH, 1 / self.threshold)
        starts = [1]
        while starts[-1] < 1 << 32:
            starts.append(math.ceil(starts[-1] * growth))
        return np.array(starts)

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign sets to size bands, returning set indices, bands and home-band flags.

        Each pair is compared in the home band of its smaller set.
        """
        non_empty = np.flatnonzero(sizes)
        min_match_size = -(
            -sizes[non_empty] * self.threshold.numerator // self.threshold.denominator
        )
        home_band, min_band = (
            self._band_starts.searchsorted([sizes[non_empty], min_match_size], "right")
            - 1
        )
        members = np.concatenate([non_empty, non_empty[min_band < home_band]])
        bands = np.concatenate([home_band, min_band[min_band < home_band]])
        return members, bands, np.arange(len(members)) < len(non_empty)

    def _max_distance(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between a set and a larger matching set."""
        slack = self.threshold.denominator - self.threshold.numerator
        return smaller_size * slack // self.threshold.numerator


def _count_overlaps(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
    """Count the columns shared by each pair of distinct rows in a sparse matrix.

    ``columns`` must be sorted.
    """
    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = np.cumsum(is_shared)[columns[is_shared[columns]]] - 1
    overlaps = np.zeros((n_rows, n_rows), np.int64)
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        entries = slice(
            *np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT])
        )
        dense = np.zeros(
            (n_rows, min(_COLUMNS_PER_PRODUCT, n_columns - start)), np.float32
        )
        dense[rows[entries], columns[entries] - start] = 1
        overlaps += (dense @ dense.T).astype(np.int64)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
