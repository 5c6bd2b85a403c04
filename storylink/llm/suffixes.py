"""Vectorised routines that suffix index tasks run on bounded blocks of bytes.

A *window* is any ``min_bytes`` consecutive bytes of a text. Its *anchor* (minimizer) is the
position with the lowest hash among those with at least ``head_bytes`` left in the window. Selection
depends only on the window's content, so identical windows have identical heads at the same offset.
Adjacent windows usually share an anchor; their union is the anchor's *context*, and ``lead`` is the
anchor's byte offset within that context.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from storylink.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    uint64_windows,
    run_starts,
    to_binary,
    to_bytes,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def find_anchors(texts: pa.Array, min_bytes: int, head_bytes: int) -> dict:
    """Return each anchor's ``text_no``, ``head`` and context ``start``, ``lead`` and ``length``.

    A periodic run like "ababab" has one anchor per period, all with the same context. Only the
    first is returned, with ``run_length`` set to the number of bytes the run covers from its
    ``start``. For all other anchors ``run_length`` is 0.
    """
    data, offsets = to_bytes(texts)
    ranks = uint64_windows(data) ^ GOLDEN_RATIO_64
    ranks *= GOLDEN_RATIO_64
    ranks &= ~_POSITION_MASK
    ranks |= np.arange(len(data), dtype=np.uint64)
    min_ranks = _sliding_minimum(ranks, min_bytes - head_bytes + 1)
    has_window = np.diff(offsets) >= min_bytes
    window_start_limits = offsets[1:] - min_bytes + 1
    edges = [
        run_starts(min_ranks),
        offsets[:-1][has_window],
        window_start_limits[has_window],
    ]
    boundaries = np.unique(np.concatenate(edges))
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_within_text = boundaries[:-1] < window_start_limits[text_idx]
    text_idx = text_idx[is_within_text]
    starts = boundaries[:-1][is_within_text]
    ends = boundaries[1:][is_within_text]
    anchors = (min_ranks[starts] & _POSITION_MASK).astype(np.int64)
    lengths = ends - starts + min_bytes - 1
    is_repeat = _repeats_previous(data, starts, lengths)
    first_in_run = np.flatnonzero(~is_repeat)
    last_in_run = np.flatnonzero(~np.roll(is_repeat, -1))
    run_lengths = np.where(
        last_in_run > first_in_run,
        starts[last_in_run] + lengths[last_in_run] - starts[first_in_run],
        0,
    )
    return {
        "text_no": text_idx[first_in_run],
        "head": extract_slices(
            data, anchors[first_in_run], np.full(len(first_in_run), head_bytes)
        ),
        "start": (starts - offsets[text_idx])[first_in_run].astype(np.int32),
        "lead": (anchors - starts)[first_in_run].astype(np.int32),
        "length": lengths[first_in_run].astype(np.int32),
        "run_length": run_lengths.astype(np.int32),
    }


def _repeats_previous(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the slices of ``data`` that both overlap and equal the previous slice."""
    periods = np.diff(starts, prepend=0)
    prefixes = uint64_windows(data)[starts]
    may_match = (lengths[1:] == lengths[:-1]) & (prefixes[1:] == prefixes[:-1])
    candidates = 1 + np.flatnonzero(may_match & (periods[1:] < lengths[:-1]))
    is_repeat = np.zeros(len(starts), bool)
    for period in np.unique(periods[candidates]):
        indices = candidates[periods[candidates] == period]
        mismatches = period + np.flatnonzero(data[period:] != data[:-period])
        first, last = np.searchsorted(
            mismatches, [starts[indices], starts[indices] + lengths[indices]]
        )
        is_repeat[indices] = first == last
    return is_repeat


def extract_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping slices of ``data`` as a binary array."""
    width = int(lengths.max(initial=1))
    slice_bytes = _rows(data, starts, width)[np.arange(width) < lengths[:, None]]
    return to_binary(slice_bytes, sizes_to_offsets(lengths))


def find_repeated_ranges(
    contexts: pa.Array, leads: np.ndarray, min_bytes: int
) -> tuple:
    """Return the indices of contexts that share a window, and the byte range those windows cover.

    Contexts are sorted twice: by the suffix starting at the anchor, and by the reversed bytes before
    it. Two contexts share a window if their forward and backward matches are long enough, which is
    determined from the longest common prefix (LCP) of adjacent entries in each sort order.
    """
    data, offsets = to_bytes(contexts)
    anchors = offsets[:-1] + leads
    forward_rank, forward_lcp = _sort_rows(_rows(data, anchors, min_bytes))
    backward_rank, backward_lcp = _sort_rows(
        _rows(data[::-1], len(data) - anchors, min_bytes)
    )
    # A context's longest match is always with one of its two neighbours in sort order.
    max_forward_lcp = np.maximum(forward_lcp, np.roll(forward_lcp, -1))[forward_rank]
    max_backward_lcp = np.maximum(backward_lcp, np.roll(backward_lcp, -1))[
        backward_rank
    ]
    max_leads = np.minimum(leads, max_backward_lcp)
    min_leads = np.maximum(
        leads - (np.diff(offsets) - min_bytes), min_bytes - max_forward_lcp
    )
    begins, ends = np.zeros((2, len(leads)), np.int32)
    for lead in range(int(leads.max(initial=0)) + 1):
        candidates = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
        forward_group = np.cumsum(forward_lcp < min_bytes - lead)[
            forward_rank[candidates]
        ]
        backward_group = np.cumsum(backward_lcp < lead)[backward_rank[candidates]]
        _, window_ids, counts = np.unique(
            forward_group << 32 | backward_group,
            return_inverse=True,
            return_counts=True,
        )
        repeated = candidates[counts[window_ids] > 1]
        begins[repeated] = leads[repeated] - lead
        ends[repeated] = np.maximum(ends[repeated], begins[repeated] + min_bytes)
    matched_idx = np.flatnonzero(ends)
    return matched_idx, begins[matched_idx], ends[matched_idx]


def remove_spans(texts: pa.Array, spans: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Merge each text's adjacent or overlapping spans; return them and the bytes outside them."""
    data, offsets = to_bytes(texts)
    text_idx = pc.list_parent_indices(spans).to_numpy()
    # Leave a one-byte gap between texts so that spans from different texts are never merged.
    shift = offsets[text_idx] + text_idx
    begins, ends = (
        np.sort(shift + spans.flatten().field(name).to_numpy())
        for name in ("begin", "end")
    )
    has_gap = np.ones(len(begins) + 1, bool)
    has_gap[1:-1] = begins[1:] > ends[:-1]
    text_idx = text_idx[has_gap[:-1]]
    begins, ends = begins[has_gap[:-1]] - text_idx, ends[has_gap[1:]] - text_idx
    edges = np.concatenate([[0], np.stack([begins, ends], axis=1).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    merged_spans = pa.StructArray.from_arrays(
        [
            (positions - offsets[text_idx]).astype(np.int32)
            for positions in (begins, ends)
        ],
        ["begin", "end"],
    )
    cleaned_texts = to_binary(
        data[keep_mask], offsets - sizes_to_offsets(ends - begins)[span_offsets]
    )
    return pa.ListArray.from_arrays(span_offsets, merged_spans), cleaned_texts


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix of ``width`` bytes per start offset, zero-padded past the end of ``data``."""
    return sliding_window_view(np.pad(data, (0, width)), width)[starts]


def _sort_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's lexicographic rank and, indexed by rank, its LCP with the previous row."""
    n_rows, width = matrix.shape
    order = np.argsort(np.ascontiguousarray(matrix).view(f"S{width}")[:, 0])
    is_mismatch = np.ones((n_rows, width + 1), bool)
    is_mismatch[1:, :width] = matrix[order[1:]] != matrix[order[:-1]]
    return np.argsort(order), is_mismatch.argmax(axis=1)
