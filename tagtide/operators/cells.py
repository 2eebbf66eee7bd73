"""Nearest neighbor search for every tag, pruned with an inverted file (IVF) index.

k-means partitions the unit vectors into about ``sqrt(n)`` cells, and neighboring cells are grouped
into a few regions. A query is replicated once per region in which it probes any cell, so shuffle
size is linear in the vocabulary size. The number of regions grows only when a region would no
longer fit in one task, beyond about four million tags.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.clustering import refine_centres
from tagtide.operators.matrices import (
    SCORE_BATCH_SIZE,
    nearest_rows,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from tagtide.operators.neighbors import (
    BLOCK_ROWS,
    NUM_NEIGHBORS,
    rank_neighbors,
    find_nearest,
    nearest_in_regions,
    find_nearest_tiled,
)
from tagtide.operators.ranking import top_n_per_key
from tagtide.sources.scratch import create_local_df, materialize, to_local_relation

MIN_REGIONS = 8
BLOCKS_PER_REGION = 32
MIN_TILES_PER_REGION = 4

# Larger than the rounding error of cosines and angles, so that ties are never pruned.
_TOLERANCE = 1e-6


def nearest_for_all(vectors: DataFrame, k: int = NUM_NEIGHBORS) -> DataFrame:
    """Return each tag's exact ``k`` nearest neighbors as ``(tag, neighbor, similarity, rank)``.

    Each tag searches its own region first. It then probes only regions with a cell whose centre and
    radius allow a match at least as close as the current ``k``-th best. If the vectors have no
    cluster structure, nothing can be pruned and the computation stays quadratic.
    """
    count = vectors.count()
    if count <= BLOCK_ROWS:
        # Brute force gives the same result, and an index is not worth building for so few vectors.
        return find_nearest_tiled(vectors, vectors, k)
    # A tag may have to probe every region, so each extra region would add a copy of all vectors.
    index = _Cells.build(vectors.select("tag", "vector"), count, k, enough=MIN_REGIONS)
    local_neighbors = materialize(index.search(index.unanswered, k))

    def select_candidate_cells(
        similarities: np.ndarray, tags: pa.RecordBatch
    ) -> np.ndarray:
        min_angle = np.maximum(np.arccos(similarities.clip(-1, 1)) - radii, 0)
        in_other_region = regions != tags["region"].to_numpy()[:, None]
        return in_other_region & (
            np.cos(min_angle) + _TOLERANCE >= tags["to_beat"].to_numpy()[:, None]
        )

    radii, regions = index.radii, index.regions
    thresholds = local_neighbors.filter(F.col("rank") == k).selectExpr(
        "tag", "similarity AS to_beat"
    )
    queries = index.placed.join(thresholds, "tag", "left").fillna({"to_beat": -1.0})
    return rank_neighbors(
        local_neighbors.union(
            index.search(index.visits(queries, select_candidate_cells), k)
        ),
        k,
    )


def near(
    vectors: DataFrame,
    k: int = NUM_NEIGHBORS,
    recall: float = 0.95,
    trial_queries: int = 512,
) -> DataFrame:
    """Return approximate ``k`` nearest neighbors as ``(tag, neighbor, similarity, rank)``.

    Each tag searches the regions of its nearest cells. The number of cells to probe is calibrated
    against an exact search for ``trial_queries`` tags, so recall is about ``recall`` whether or not
    the vectors form clear clusters. Zero vectors are excluded.
    """
    vectors = vectors.select("tag", "vector").filter(
        F.exists("vector", lambda x: x != 0)
    )
    count = vectors.count()
    if count < 2:
        return find_nearest(vectors, vectors, k)
    index = _Cells.build(vectors, count, k)
    n_probes = _estimate_probe_count(
        index, _sample_vectors(vectors, trial_queries, "trial"), k, recall
    )

    def select_nearest_cells(similarities: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
        return (
            similarities
            >= np.partition(similarities, -n_probes, axis=1)[:, [-n_probes]]
        )

    candidates = index.search(index.visits(index.unanswered, select_nearest_cells), k)
    return top_n_per_key(candidates, "tag", [F.desc("similarity"), "neighbor"], k)


@dataclass(frozen=True)
class _Cells:
    """An IVF index of k-means cells grouped into regions.

    ``placed`` holds each tag's unit ``vector``, ``region`` and ``cell``. The arrays have one entry
    per non-empty cell.
    """

    placed: DataFrame
    members: DataFrame
    centres: np.ndarray
    radii: np.ndarray
    regions: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, count: int, k: int, enough: float = inf
    ) -> "_Cells":
        """Build the index, exceeding ``enough`` regions only if needed to fit each in one task."""
        seeds = _to_unit_matrix(
            _sample_vectors(vectors, ceil(sqrt(count)), "centres").toArrow()
        )
        centres = normalize_rows(
            refine_centres(vectors, np.unique(seeds.round(6), axis=0), steps=1)
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _to_unit_matrix(batch)
                cells, cosines = nearest_rows(points, centres, 1)
                columns = [
                    batch["tag"],
                    to_list_array(points),
                    cells.ravel(),
                    cosines.ravel(),
                ]
                yield pa.record_batch(columns, ["tag", "vector", "cell", "cosine"])

        schema = "tag STRING, vector ARRAY<DOUBLE>, cell BIGINT, cosine DOUBLE"
        assignments = materialize(vectors.mapInArrow(assign_cells, schema))
        cell_stats = (
            assignments.groupBy("cell").agg(F.count("*"), F.min("cosine")).toArrow()
        )
        cell_ids, sizes, min_cosines = (
            column.to_numpy() for column in cell_stats.sort_by("cell").columns
        )
        regions = np.zeros(len(cell_ids), np.int32)
        for region_id, cells in enumerate(
            _bisect_cells(np.arange(len(cell_ids)), centres[cell_ids], sizes, enough)
        ):
            regions[cells] = region_id
        cell_regions = create_local_df(
            vectors.sparkSession, zip(cell_ids, regions), "cell BIGINT, region INT"
        )
        placed = assignments.join(F.broadcast(cell_regions), "cell").drop("cosine")
        # Among tags with identical unit vectors, only the first k + 1 can be a top-k neighbor.
        hashed = placed.withColumn("direction", F.xxhash64("vector"))
        members = materialize(top_n_per_key(hashed, "direction", ["tag"], k + 1))
        return cls(
            placed,
            members,
            centres[cell_ids],
            np.arccos(min_cosines.clip(-1, 1)),
            regions,
        )

    @property
    def unanswered(self) -> DataFrame:
        """All tags as queries, with the similarity threshold ``to_beat`` at its minimum."""
        return self.placed.withColumn("to_beat", F.lit(-1.0))

    def visits(
        self,
        tags: DataFrame,
        select_cells: Callable[[np.ndarray, pa.RecordBatch], np.ndarray],
    ) -> DataFrame:
        """Route queries to regions, returning one row per tag and ``region`` to probe.

        ``select_cells`` takes the query-to-centre cosines and the query batch, and returns a mask
        of the cells to probe.
        """
        centres = self.centres
        regions = self.regions
        query_cols = ["tag", "vector", "to_beat"]

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            step = max(SCORE_BATCH_SIZE // len(centres), 16)
            chunks = (
                batch.slice(offset, step)
                for batch in batches
                for offset in range(0, len(batch), step)
            )
            for chunk in chunks:
                cell_mask = select_cells(to_matrix(chunk["vector"]) @ centres.T, chunk)
                target_regions = pa.array(
                    [np.unique(regions[row]) for row in cell_mask], pa.list_(pa.int32())
                )
                yield chunk.select(query_cols).append_column("regions", target_regions)

        schema = "tag STRING, vector ARRAY<DOUBLE>, to_beat DOUBLE, regions ARRAY<INT>"
        routed = materialize(tags.mapInArrow(route_queries, schema))
        return routed.select(*query_cols, F.explode("regions").alias("region"))

    def search(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbors in the regions it was routed to."""

        def count_blocks(df: DataFrame, output_col: str, min_blocks: int) -> DataFrame:
            n_blocks = F.ceil(F.count("*") / (BLOCKS_PER_REGION * BLOCK_ROWS)).cast(
                "int"
            )
            return df.groupBy("region").agg(
                F.greatest(n_blocks, F.lit(min_blocks)).alias(output_col)
            )

        query_blocks = count_blocks(
            routed_queries, "query_blocks", MIN_TILES_PER_REGION
        )
        block_counts = query_blocks.join(
            count_blocks(self.members, "member_blocks", 1), "region"
        )
        layout = F.broadcast(to_local_relation(block_counts, len(self.regions)))
        queries, members = (
            df.join(layout, "region") for df in (routed_queries, self.members)
        )
        return nearest_in_regions(queries, members, k)


def _bisect_cells(
    cells: np.ndarray, centres: np.ndarray, sizes: np.ndarray, enough: float
) -> Iterator[np.ndarray]:
    """Recursively bisect cells along their principal axis until each group fits in a region."""
    max_rows = min(
        BLOCKS_PER_REGION * BLOCK_ROWS, sizes.sum() / MIN_REGIONS if enough > 1 else inf
    )
    if len(cells) == 1 or sizes[cells].sum() <= max_rows:
        yield cells
        return
    deviations = centres[cells] - centres[cells].mean(axis=0)
    cells = cells[
        np.argsort(deviations @ np.linalg.eigh(deviations.T @ deviations)[1][:, -1])
    ]
    cumulative_sizes = np.cumsum(sizes[cells])
    split_index = np.searchsorted(cumulative_sizes, cumulative_sizes[-1] / 2).clip(
        1, len(cells) - 1
    )
    yield from _bisect_cells(cells[:split_index], centres, sizes, enough / 2)
    yield from _bisect_cells(cells[split_index:], centres, sizes, enough / 2)


def _estimate_probe_count(
    index: _Cells, sample: DataFrame, k: int, recall: float
) -> int:
    """Estimate how many cells each query must probe to reach the target ``recall``."""
    ground_truth = to_local_relation(
        find_nearest(sample, index.placed, k).join(sample, "tag"), sample.count() * k
    )
    neighbor_regions = index.placed.select(F.col("tag").alias("neighbor"), "region")
    pairs = neighbor_regions.join(F.broadcast(ground_truth), "neighbor").toArrow()
    probe_counts = []
    for query, region in zip(_to_unit_matrix(pairs), pairs["region"].to_numpy()):
        similarities = index.centres @ query
        probe_counts.append(
            (similarities >= similarities[index.regions == region].max() - 1e-9).sum()
        )
    return int(np.quantile(probe_counts, recall, method="higher"))


def _sample_vectors(vectors: DataFrame, n: int, salt: str) -> DataFrame:
    return to_local_relation(
        vectors.orderBy(F.xxhash64(F.lit(salt), "tag"), "tag").limit(n), n
    )


def _to_unit_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalize_rows(to_matrix(table["vector"]))
