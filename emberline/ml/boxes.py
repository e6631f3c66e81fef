"""Task-local inner product search. Vectors are grouped into small bounding boxes, most of which can be pruned.

A box table holds each box's ``ids``, flattened ``vectors``, ``low`` and ``high`` corners and maximum norm, ``reach``.
The corners and the norm each give an upper bound on any score in the box (Ram and Gray, "Maximum Inner-Product
Search using Cone Trees", 2012; Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015).
"""

import numpy as np
import pyarrow as pa

from emberline.ml.matrices import to_matrix

BOXES_SCHEMA = "ids array<bigint>, vectors array<double>, low array<double>, high array<double>, reach double"
_BOX_SIZE = 512


def _split_at_median(vectors: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Recursively split ``indices`` at the median of the highest-variance axis until each part fits in a box."""
    if len(indices) <= _BOX_SIZE:
        return [indices]
    split_axis = vectors[indices].var(axis=0).argmax()
    halves = np.array_split(indices[np.argsort(vectors[indices, split_axis])], 2)
    return [box for half in halves for box in _split_at_median(vectors, half)]


def build_boxes(ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    """Group vectors of similar norm and position into bounding boxes, largest norms first."""
    norms = np.linalg.norm(vectors, axis=1)
    norm_buckets = np.split(np.lexsort((ids, -norms)), _BOX_SIZE * 4 ** np.arange(10))
    boxes = [
        box
        for bucket in norm_buckets
        if len(bucket)
        for box in _split_at_median(vectors, bucket)
    ]
    return pa.table(
        {
            "ids": [ids[box] for box in boxes],
            "vectors": [vectors[box].ravel() for box in boxes],
            "low": [vectors[box].min(axis=0) for box in boxes],
            "high": [vectors[box].max(axis=0) for box in boxes],
            "reach": [norms[box].max() for box in boxes],
        }
    )


def score_upper_bounds(queries: np.ndarray, boxes: pa.Table) -> np.ndarray:
    """Return an upper bound on the inner product for each box and query."""
    low, high = (
        to_matrix(boxes[corner], queries.shape[1]) for corner in ("low", "high")
    )
    corner_bounds = high @ queries.clip(min=0).T + low @ queries.clip(max=0).T
    return np.minimum(
        corner_bounds, np.outer(boxes["reach"], np.linalg.norm(queries, axis=1))
    )


def find_nearest_box(vectors: np.ndarray, boxes: pa.Table) -> np.ndarray:
    """Return the index of the box whose centre is closest to each vector."""
    centres = (
        sum(to_matrix(boxes[corner], vectors.shape[1]) for corner in ("low", "high"))
        / 2
    )
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def search(
    queries: np.ndarray, thresholds: np.ndarray, boxes: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` ids and scores, best first. Unfilled slots keep the threshold as their score."""
    best_scores = np.tile(thresholds[:, None], k)
    best_ids = np.zeros((len(queries), k), np.int64)
    kth_scores = thresholds.copy()
    for upper_bounds, ids, vectors in zip(
        score_upper_bounds(queries, boxes), boxes["ids"], boxes["vectors"]
    ):
        active_rows = np.flatnonzero(upper_bounds > kth_scores)
        if len(active_rows) == 0:
            continue
        scores = (
            vectors.values.to_numpy().reshape(len(ids), -1) @ queries[active_rows].T
        )
        improves = scores.max(axis=0) > kth_scores[active_rows]
        rows = active_rows[improves]
        merged_scores = np.hstack([best_scores[rows], scores.T[improves]])
        top_indices = np.argpartition(merged_scores, -k, axis=1)[:, -k:]
        previous_ids = np.take_along_axis(
            best_ids[rows], top_indices.clip(max=k - 1), axis=1
        )
        best_ids[rows] = np.where(
            top_indices < k,
            previous_ids,
            ids.values.to_numpy()[(top_indices - k).clip(min=0)],
        )
        best_scores[rows] = np.take_along_axis(merged_scores, top_indices, axis=1)
        kth_scores[rows] = best_scores[rows].min(axis=1)
    order = np.argsort(-best_scores, axis=1, kind="stable")
    return np.take_along_axis(best_ids, order, axis=1), np.take_along_axis(
        best_scores, order, axis=1
    )
