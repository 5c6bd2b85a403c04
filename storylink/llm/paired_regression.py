"""Sparse logistic regression with a penalty on logit differences between paired examples.

Spark's logistic regression does not support this penalty, so the model is fitted locally on a
bounded training sample.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storylink.llm.arrays import sizes_to_offsets, expand_group_indices

# L1 regularisation strength. Drives the weights of redundant features to zero.
_L1_PENALTY = 0.5
# L2 regularisation strength. Pulls weights towards their priors, so that correlated features each
# keep enough weight to matter when they occur alone.
_L2_PENALTY = 0.3
# Soft label of a pseudo-example that keeps the bias finite when there are no other positives.
_PRIOR_RATE = 0.1
_MAX_SWEEPS = 200
_TOLERANCE = 0.01
# Examples are indexed in chunks because sorting needs several times the memory of its input.
_ROWS_PER_CHUNK = 1_024


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_paired_regression(
    labels: np.ndarray,
    features: pa.ListArray,
    partners: pa.ListArray,
    expected: np.ndarray,
    pairing_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using coordinate descent.

    ``features[i]`` holds the feature indices of example ``i``, and each list in ``partners[i]`` is
    a variant that should get the same score. Half of ``pairing_penalty`` times the squared
    difference of their logits is added to the log loss. ``expected`` holds each weight's prior.
    """
    n_features = len(expected)
    feature_rows = _rows_by_feature(features, n_features)
    original_features = features.take(pc.list_parent_indices(partners))
    removed_index, added_index = (
        _rows_by_feature(_feature_difference(left, right), n_features)
        for left, right in (
            (original_features, partners.flatten()),
            (partners.flatten(), original_features),
        )
    )
    labels = labels.astype(float)
    weights, bias = np.zeros(n_features), float(np.log(_PRIOR_RATE / (1 - _PRIOR_RATE)))
    logits, logit_diffs = np.full(len(labels), bias), np.zeros(len(original_features))

    def run_sweep(feature_ids: np.ndarray) -> bool:
        """Update the bias and the given features' weights once, and return True on convergence."""
        nonlocal bias, logits
        gradient, hessian = _derivatives(
            np.append(logits, bias), np.append(labels, _PRIOR_RATE)
        )
        largest_step = step = _clip_step(-gradient / (hessian + _L2_PENALTY))
        bias += step
        logits += step
        for feature in feature_ids:
            rows, removed_pairs, added_pairs = (
                feature_rows[feature],
                removed_index[feature],
                added_index[feature],
            )
            gradient, hessian = _derivatives(logits[rows], labels[rows])
            gradient += _L1_PENALTY + _L2_PENALTY * (
                weights[feature] - expected[feature]
            )
            gradient += pairing_penalty * (
                logit_diffs[removed_pairs].sum() - logit_diffs[added_pairs].sum()
            )
            hessian += _L2_PENALTY + pairing_penalty * (
                len(removed_pairs) + len(added_pairs)
            )
            step = max(_clip_step(-gradient / hessian), -weights[feature])
            if step:
                weights[feature] += step
                logits[rows] += step
                logit_diffs[removed_pairs] += step
                logit_diffs[added_pairs] -= step
                largest_step = max(largest_step, step, key=abs)
        return abs(largest_step) < _TOLERANCE

    # Most weights stay at zero, so iterate the active set to convergence between full sweeps.
    for _ in range(_MAX_SWEEPS):
        if run_sweep(np.arange(n_features)):
            break
        for _ in range(_MAX_SWEEPS):
            if run_sweep(np.flatnonzero(weights)):
                break
    return weights, bias


def _derivatives(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    probs = sigmoid(logits)
    return float((probs - labels).sum()), float(probs @ (1 - probs))


def _clip_step(step: float) -> float:
    """Clip a Newton step to [-1, 1] to avoid overshooting where the loss is flat."""
    return min(max(step, -1.0), 1.0)


def _pieces(feature_lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and feature indices of all entries, one chunk of rows at a time."""
    for start in range(0, len(feature_lists), _ROWS_PER_CHUNK):
        chunk = feature_lists.slice(start, _ROWS_PER_CHUNK)
        rows = np.repeat(
            start + np.arange(len(chunk)), chunk.value_lengths().to_numpy()
        )
        yield rows, chunk.flatten().to_numpy()


def _feature_difference(left: pa.ListArray, right: pa.ListArray) -> pa.ListArray:
    """Return, for each row, the features that are in ``left`` but not in ``right``."""
    sizes = np.zeros(len(left), np.int64)
    features = [np.empty(0, np.int32)]
    for chunk_pair in zip(_pieces(left), _pieces(right)):
        left_only = np.setdiff1d(
            *(rows << 32 | feature_ids for rows, feature_ids in chunk_pair)
        )
        sizes += np.bincount(left_only >> 32, minlength=len(left))
        features.append((left_only & 0xFFFFFFFF).astype(np.int32))
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), np.concatenate(features))


def _rows_by_feature(feature_lists: pa.ListArray, n_features: int) -> list[np.ndarray]:
    """Build an inverted index from each feature to the rows that contain it."""
    total_counts = np.zeros(n_features, np.int64)
    for _, features in _pieces(feature_lists):
        total_counts += np.bincount(features, minlength=n_features)
    offsets = sizes_to_offsets(total_counts)
    row_indices = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1].copy()
    for rows, features in _pieces(feature_lists):
        chunk_counts = np.bincount(features, minlength=n_features)
        feature, pos = expand_group_indices(chunk_counts)
        row_indices[write_offsets[feature] + pos] = rows[
            np.argsort(features, kind="stable")
        ]
        write_offsets += chunk_counts
    return np.split(row_indices, offsets[:-1])[1:]
