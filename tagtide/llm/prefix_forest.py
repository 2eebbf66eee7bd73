"""Approximate nearest neighbor search by Euclidean distance, using an LSH forest.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree hashes a vector to 64 bits, one
per random hyperplane, and is stored as a sorted array of these hashes. A query descends to its
longest matching prefix, then ascends all trees synchronously, one bit at a time, until it has
enough candidates. The candidates are ranked by exact distance.

Vectors are hash-partitioned by id and vector into segments of bounded size, so duplicate vectors
cannot cause skew. Each segment is indexed once and queried in batches, and the per-segment results
are merged. Vectors are shuffled once, and each query is shuffled once per segment.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.matrices import to_matrix
from tagtide.operators.ranking import top_n_per_key
from tagtide.session import parallelism

HASH_BITS = 64
MIN_CANDIDATES = 160

_QUERY_BATCH_SIZE = 128
_VECTOR_BATCH_SIZE = 1024
# Mask of the bits after the prefix, for each prefix length from 0 to 64.
_SUFFIX_MASKS = np.array(
    [2 ** (HASH_BITS - prefix_len) - 1 for prefix_len in range(HASH_BITS + 1)],
    np.uint64,
)


def find_approximate_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.97,
    trees: int = 64,
    probes: int = 128,
    segment_size: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top-``k`` neighbors.

    Both inputs need ``vec_id`` and ``embedding`` columns. ``score`` is the distance in double
    precision. Neighbors are ranked nearest first, with ties broken by the smaller id, and
    self-matches are excluded. The candidate count is tuned per segment: ``probes`` sample vectors
    are checked against brute-force search until they reach ``recall`` on the segment's share of
    the ``k`` neighbors.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero, or contain a
    null or non-finite value. Only vectors of the same dimension are compared. Duplicate ids count
    once, using their nearest vector.
    """
    n_vectors = vectors.count()
    # Spread the work over a few tasks even if the table would fit in one segment.
    n_segments = ceil(max(n_vectors / segment_size, sqrt(n_vectors) / 16, 1))
    segment_id = F.pmod(F.xxhash64("id", "vector"), F.lit(n_segments))
    all_segment_ids = F.explode(F.sequence(F.lit(0), F.lit(n_segments - 1)))
    vector_rows = _prepare_vectors(vectors).select(
        "*", segment_id.alias("segment"), F.lit(False).alias("asks")
    )
    rows = vector_rows.union(
        _prepare_vectors(queries).select("*", all_segment_ids, F.lit(True))
    )
    rows = rows.withColumn("index", F.xxhash64("segment", F.size("vector")))
    n_partitions = min(4 * n_segments, parallelism(vectors.sparkSession))
    sorted_rows = rows.repartition(n_partitions, "index").sortWithinPartitions(
        "index", "asks", "id", "vector"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_index_id = None
        vector_batches = []
        forest = None
        for index_id, is_query, batch in _iter_group_slices(batches):
            if index_id != current_index_id:
                current_index_id = index_id
                vector_batches = []
                forest = None
            if not is_query:
                vector_batches.append(batch)
            elif vector_batches:
                if forest is None:
                    forest = PrefixForest(
                        pa.Table.from_batches(vector_batches), trees, seed
                    )
                    n_candidates = forest.candidates_for(
                        recall, ceil(k / n_segments), probes
                    )
                yield forest.search(batch, k, max(n_candidates, 2 * k))

    neighbors = sorted_rows.mapInArrow(
        search_partition, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    deduplicated = neighbors.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_key(deduplicated, "query_id", ["score", "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class PrefixForest:
    """LSH forest index over one segment's ``(id, vector)`` rows, which must be sorted by id."""

    def __init__(self, segment: pa.Table, trees: int, seed: int) -> None:
        self.ids = segment["id"].to_numpy()
        self.vectors = to_matrix(segment["vector"]).astype(float)
        rng = np.random.default_rng(seed)
        self.normals = rng.standard_normal((trees * HASH_BITS, self.vectors.shape[1]))
        # Anchor each hyperplane at the mean of a few sampled vectors to handle uncentered data.
        anchors = self.vectors[rng.integers(len(self.ids), size=(4, len(self.normals)))]
        self.offsets = (anchors.mean(axis=0) * self.normals).sum(axis=1)
        hashes = self._hash(self.vectors)
        self.rows = hashes.argsort(axis=1).astype(np.int32)
        self.strings = np.take_along_axis(hashes, self.rows, axis=1)

    def candidates_for(self, recall: float, k: int, probes: int) -> int:
        """Estimate the candidate count needed to reach ``recall`` on ``probes`` sample vectors."""
        probe_rows = np.unique(np.linspace(0, len(self.ids) - 1, probes).astype(int))
        ids = self.ids[probe_rows]
        vectors = self.vectors[probe_rows]
        all_rows = np.arange(len(self.ids))
        ground_truth = [
            self._nearest(*probe, all_rows, k)[0] for probe in zip(ids, vectors)
        ]
        probe_ranges, n_candidates = self._descend(vectors), max(MIN_CANDIDATES, 2 * k)
        while n_candidates < len(self.ids):
            hits = sum(
                self._ascend(ranges, n_candidates)[neighbors].sum()
                for ranges, neighbors in zip(probe_ranges, ground_truth)
            )
            if hits >= recall * sum(map(len, ground_truth)):
                break
            n_candidates += n_candidates // 3
        return n_candidates

    def search(
        self, queries: pa.RecordBatch, k: int, n_candidates: int
    ) -> pa.RecordBatch:
        """Return each query's ``k`` nearest neighbors among more than ``n_candidates`` rows."""
        ids = queries["id"].to_numpy()
        vectors = to_matrix(queries["vector"]).astype(float)
        results = [
            self._nearest(
                query_id, vector, np.flatnonzero(self._ascend(ranges, n_candidates)), k
            )
            for query_id, vector, ranges in zip(ids, vectors, self._descend(vectors))
        ]
        rows, scores = map(np.concatenate, zip(*results))
        query_ids = np.repeat(ids, [len(neighbors) for neighbors, _ in results])
        return pa.record_batch(
            {"query_id": query_ids, "vec_id": self.ids[rows], "score": scores}
        )

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit hashes, indexed by ``[tree, vector]``."""
        batches = np.array_split(vectors, ceil(len(vectors) / _VECTOR_BATCH_SIZE))
        bits = [
            np.packbits(batch @ self.normals.T > self.offsets, axis=1)
            for batch in batches
        ]
        return np.ascontiguousarray(np.vstack(bits).view(">u8").T, np.uint64)

    def _descend(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ranges of sorted hashes that share each prefix of each vector's hash.

        The result is indexed by ``[vector, prefix length, start/stop, tree]``.
        """
        ranges = [
            [
                np.searchsorted(
                    tree_hashes, query_hashes[:, None] & ~_SUFFIX_MASKS, side="left"
                ),
                np.searchsorted(
                    tree_hashes, query_hashes[:, None] | _SUFFIX_MASKS, side="right"
                ),
            ]
            for tree_hashes, query_hashes in zip(self.strings, self._hash(vectors))
        ]
        return np.array(ranges).transpose(2, 3, 1, 0)

    def _ascend(self, ranges: np.ndarray, n_candidates: int) -> np.ndarray:
        """Shorten the prefix until more than ``n_candidates`` rows match, and return their mask."""
        candidate_mask = np.zeros(len(self.ids), bool)
        match_counts = (ranges[:, 1] - ranges[:, 0]).sum(axis=1)
        last_checked_count = n_candidates
        for prefix_len in range(HASH_BITS, -1, -1):
            # Skip the distinct count for levels that add few new matches.
            if match_counts[prefix_len] > 1.25 * last_checked_count or not prefix_len:
                last_checked_count = match_counts[prefix_len]
                for rows, start, stop in zip(self.rows, *ranges[prefix_len].tolist()):
                    candidate_mask[rows[start:stop]] = True
                if np.count_nonzero(candidate_mask) > n_candidates:
                    break
        return candidate_mask

    def _nearest(
        self, query_id: int, vector: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[self.ids[rows] != query_id]
        differences = self.vectors[rows]
        differences -= vector
        distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
        order = distances.argsort(kind="stable")
        _, first_index_per_id = np.unique(self.ids[rows[order]], return_index=True)
        top_k = order[np.sort(first_index_per_id)[:k]]
        return rows[top_k], distances[top_k]


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    vector = F.col("embedding")
    is_valid = F.forall(vector, is_finite) & F.exists(vector, lambda value: value != 0)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_valid)
    return (
        valid_vectors.select(F.col("vec_id").cast("long"), vector)
        .toDF("id", "vector")
        .distinct()
    )


def _iter_group_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Yield bounded slices of the sorted rows, each with a single ``index`` and ``asks`` value."""
    for batch in batches:
        index_ids, is_query = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("index", "asks")
        )
        is_slice_start = np.arange(len(batch)) % _QUERY_BATCH_SIZE == 0
        is_slice_start[1:] |= (index_ids[1:] != index_ids[:-1]) | (
            is_query[1:] != is_query[:-1]
        )
        starts = np.flatnonzero(is_slice_start).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield index_ids[start], is_query[start], batch.slice(start, stop - start)
