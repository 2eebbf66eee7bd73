"""Chunked in-memory storage of one tile's member vectors for batched nearest neighbor search."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtide.operators.matrices import (
    COSINE_DECIMALS,
    nearest_rows,
    to_matrix,
    normalize_rows,
)

CHUNK_ROWS = 512


class VectorChunks:
    """A chunked vector index built from ``(tag, vector)`` batches.

    Each batch must be sorted by tag and should ideally contain similar vectors.
    """

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        self.vectors, tags = [], []
        for batch in batches:
            points = normalize_rows(to_matrix(batch["vector"]))
            self.vectors += np.array_split(
                points, range(CHUNK_ROWS, len(points), CHUNK_ROWS)
            )
            # Copy the column, since a reference would keep the whole batch in memory.
            tags.append(pa.concat_arrays([batch["tag"]]))
        self.tags = pa.concat_arrays(tags)
        self.tag_ranks = pc.rank(self.tags).to_numpy()
        self.starts = np.cumsum([0, *map(len, self.vectors)])
        self.centres = normalize_rows(
            np.array([chunk.sum(axis=0) for chunk in self.vectors])
        )
        min_cosines = [
            (chunk @ centre).min() for chunk, centre in zip(self.vectors, self.centres)
        ]
        # More than twice the error of a float32 cosine, so that ties are never pruned.
        self.slack = (self.centres.shape[1] + 16) * float(np.finfo(np.float32).eps)
        self.radii = _angles(np.array(min_cosines) - self.slack)

    def best_pairs(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's exact top ``k`` members, except any clearly below its ``to_beat``."""
        points = normalize_rows(to_matrix(queries["vector"]))
        thresholds = queries["to_beat"].to_numpy() - self.slack
        top_indices = np.zeros((len(points), k), int)
        cosines = np.full((len(points), k), -np.inf)
        queries_by_chunk = map(np.flatnonzero, self._contenders(points, thresholds, k))
        for start, chunk, query_indices in zip(
            self.starts, self.vectors, queries_by_chunk
        ):
            if len(query_indices):
                candidates, scores = nearest_rows(points[query_indices], chunk, k)
                candidates = np.hstack([top_indices[query_indices], candidates + start])
                scores = np.hstack([cosines[query_indices], scores])
                rounded_scores = np.rint(scores * 10.0**COSINE_DECIMALS)
                top_k = np.lexsort((self.tag_ranks[candidates], -rounded_scores))[:, :k]
                top_indices[query_indices] = np.take_along_axis(
                    candidates, top_k, axis=1
                )
                cosines[query_indices] = np.take_along_axis(scores, top_k, axis=1)
        meets_threshold = cosines >= thresholds[:, None]
        tags = queries["tag"].take(meets_threshold.nonzero()[0])
        neighbors = self.tags.take(top_indices[meets_threshold])
        return pa.record_batch(
            {"tag": tags, "neighbor": neighbors, "similarity": cosines[meets_threshold]}
        )

    def _contenders(
        self, points: np.ndarray, thresholds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a chunk-by-query mask of chunks that may hold a top-``k`` match above threshold.

        A chunk is pruned by its centre and radius, or else if its maximum float32 cosine is below
        the threshold or below the maxima of ``k`` other chunks.
        """
        points_f32 = points.astype(np.float32)
        max_angles = _angles(thresholds)
        max_cosines = np.full((len(self.vectors), len(points)), -np.inf, np.float32)
        for chunk_max, chunk, centre, radius in zip(
            max_cosines, self.vectors, self.centres, self.radii
        ):
            query_indices = np.flatnonzero(
                _angles(points @ centre + self.slack) <= radius + max_angles
            )
            chunk_max[query_indices] = (
                chunk.astype(np.float32) @ points_f32[query_indices].T
            ).max(axis=0)
        if len(max_cosines) > k:
            thresholds = np.maximum(
                thresholds, np.partition(max_cosines, -k, axis=0)[-k] - self.slack
            )
        return max_cosines >= thresholds


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
