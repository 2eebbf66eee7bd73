"""NumPy helpers for processing batches of vectors within a Spark task."""

import numpy as np
import pyarrow as pa

COSINE_DECIMALS = 9
SCORE_BATCH_SIZE = 2**18


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0.0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def top_k_columns(similarities: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` cosine similarities, highest first.

    Ties at nine decimal places are broken by the lower index. Similarity and index are packed into
    one sort key, so the cost does not depend on the number of ties.
    """
    num_cols = similarities.shape[1]
    sort_keys = similarities * -(10.0**COSINE_DECIMALS)
    np.rint(sort_keys, out=sort_keys)
    sort_keys *= num_cols
    sort_keys += np.arange(num_cols, dtype=float)
    if k < num_cols:
        sort_keys.partition(k, axis=1)
    return np.sort(sort_keys[:, :k], axis=1).astype(np.int64) % num_cols


def nearest_rows(
    queries: np.ndarray, members: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and cosine similarities of the ``k`` nearest members per unit query vector."""
    batch_size = max(SCORE_BATCH_SIZE // len(members), 16)
    indices, similarities = [], []
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ members.T
        indices.append(top_k_columns(scores, k))
        similarities.append(np.take_along_axis(scores, indices[-1], axis=1))
    return np.vstack(indices), np.vstack(similarities)


def nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Assign each point to its nearest centroid by Euclidean distance; the lowest index wins ties."""
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batch_size = max(SCORE_BATCH_SIZE // len(centroids), 16)
    assignments = []
    for start in range(0, len(points), batch_size):
        costs = half_squared_norms - points[start : start + batch_size] @ centroids.T
        assignments.append(
            (costs <= costs.min(axis=1, keepdims=True) + 1e-13).argmax(axis=1)
        )
    return np.concatenate(assignments)
