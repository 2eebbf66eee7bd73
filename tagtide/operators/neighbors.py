"""Exact k-nearest-neighbor search by cosine similarity.

To avoid a cross join of tags, tasks multiply blocks of vectors and emit only the top neighbors per
query and block, which a window then merges. Ties at nine decimal places are broken by tag in code
point order, and a zero vector has similarity 0 to every vector.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from math import ceil, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.vectors import VECTOR_SIZE, is_valid_vector
from tagtide.operators.chunks import VectorChunks
from tagtide.operators.matrices import (
    COSINE_DECIMALS,
    nearest_rows,
    to_matrix,
    normalize_rows,
)
from tagtide.operators.ranking import top_n_per_key
from tagtide.session import parallelism

NUM_NEIGHBORS = 8
MAX_SHIPPED_QUERIES = 2_048
BLOCK_ROWS = 16_384
ROWS_AT_ONCE = 2_048

_SLICE_KEYS = ["region", "row", "column", "asks", "cell"]
_PAIRS_SCHEMA = "tag STRING, neighbor STRING, similarity DOUBLE"
_EMPTY_PAIRS = pa.schema(
    {"tag": "string", "neighbor": "string", "similarity": "double"}
).empty_table()


def filter_valid_vectors(vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Keep the ``(tag, vector)`` rows whose vector has exactly ``size`` values, all finite."""
    return vectors.filter(is_valid_vector(F.col("vector"), size))


def find_nearest(
    queries: DataFrame, vectors: DataFrame, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Return ``(tag, neighbor, similarity, rank)`` for each query's ``k`` nearest other tags.

    Small query sets are sent to every task to avoid shuffling ``vectors``. Larger ones are tiled.
    """
    local_queries = (
        queries.select("tag", "vector").limit(MAX_SHIPPED_QUERIES + 1).toArrow()
    )
    if local_queries.num_rows > MAX_SHIPPED_QUERIES:
        return find_nearest_tiled(queries, vectors, k)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_pairs(
                local_queries, pa.Table.from_batches([batch]), k
            ).to_batches()

    return rank_neighbors(
        vectors.select("tag", "vector").mapInArrow(search_partition, _PAIRS_SCHEMA), k
    )


def find_nearest_tiled(
    queries: DataFrame, vectors: DataFrame, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Scale :func:`find_nearest` to any number of queries, pairing one block per side in each tile."""
    min_blocks = ceil(sqrt(2 * parallelism(vectors.sparkSession)))
    num_members = vectors.count()
    num_queries = num_members if queries is vectors else queries.count()
    layout = {
        "region": F.lit(0),
        "cell": F.lit(0),
        "to_beat": F.lit(-1.0),
        "query_blocks": F.lit(max(min_blocks, ceil(num_queries / BLOCK_ROWS))),
        "member_blocks": F.lit(max(min_blocks, ceil(num_members / BLOCK_ROWS))),
    }
    return nearest_in_regions(
        queries.withColumns(layout), vectors.withColumns(layout), k
    )


def nearest_in_regions(queries: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Find each query's ``k`` nearest members within the regions for which it has a row.

    Both inputs have ``region`` and that region's ``query_blocks`` and ``member_blocks``. A ``cell``
    groups nearby members, and members with similarity below a query's ``to_beat`` can be pruned.
    A task holds one block of members in memory and streams the queries in batches.
    """

    def assign_block(num_blocks_col: str) -> Column:
        return F.pmod(F.hash("tag"), num_blocks_col)

    def explode_blocks(num_blocks_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(num_blocks_col) - 1))

    def assign_tiles(df: DataFrame, *columns: Column | str) -> DataFrame:
        tiled = df.select("region", *columns, "tag", "vector")
        return tiled.toDF(*_SLICE_KEYS, "to_beat", "tag", "vector")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_tiles(batches, k)

    query_cols = (F.lit(1), F.lit(0), "to_beat")
    member_cols = (F.lit(0), "cell", F.lit(None))
    query_tiles = assign_tiles(
        queries,
        assign_block("query_blocks"),
        explode_blocks("member_blocks"),
        *query_cols,
    )
    member_tiles = assign_tiles(
        members,
        explode_blocks("query_blocks"),
        assign_block("member_blocks"),
        *member_cols,
    )
    # Set the count explicitly: AQE coalesces partitions by size, which understates compute cost.
    num_partitions = parallelism(members.sparkSession)
    tiles = query_tiles.union(member_tiles).repartition(
        num_partitions, "region", "row", "column"
    )
    return rank_neighbors(
        tiles.sortWithinPartitions(*_SLICE_KEYS, "tag").mapInArrow(
            search_partition, _PAIRS_SCHEMA
        ),
        k,
    )


def rank_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ``(tag, neighbor, similarity)`` rows per tag, with their ``rank``."""
    quantized_similarity = F.rint(F.col("similarity") * 10.0**COSINE_DECIMALS)
    return top_n_per_key(pairs, "tag", [quantized_similarity.desc(), "neighbor"], k)


def add_mutual_flag(neighbors: DataFrame) -> DataFrame:
    """Add ``mutual``: whether the tag is also in its neighbor's list."""
    pair_window = Window.partitionBy(
        F.least("tag", "neighbor"), F.greatest("tag", "neighbor")
    )
    return neighbors.withColumn("mutual", F.count("*").over(pair_window) == 2)


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top pairs in each tile. Input must be sorted by tile, members before queries."""
    for _, tile_slices in groupby(_iter_tile_slices(batches), itemgetter(0)):
        members = None
        for is_query, side_slices in groupby(tile_slices, itemgetter(1)):
            side_batches = map(itemgetter(2), side_slices)
            if not is_query:
                members = VectorChunks(side_batches)
            elif members:
                for queries in side_batches:
                    # Fetch one extra neighbor, since the query itself may be among the members.
                    pairs = members.best_pairs(queries, k + 1)
                    yield pairs.filter(pc.not_equal(pairs["tag"], pairs["neighbor"]))


def _iter_tile_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], int, pa.RecordBatch]]:
    """Yield ``(tile, is_query, rows)`` for size-limited slices that share a tile, side and cell."""
    for batch in batches:
        keys = np.column_stack([batch[name] for name in _SLICE_KEYS])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, end in pairwise([*starts, len(batch)]):
            *tile, is_query, _ = keys[start].tolist()
            for offset in range(start, end, ROWS_AT_ONCE):
                yield tile, is_query, batch[offset : min(offset + ROWS_AT_ONCE, end)]


def _top_k_pairs(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    if not (queries.num_rows and members.num_rows):
        return _EMPTY_PAIRS
    members = members.sort_by("tag")
    query_matrix, member_matrix = (
        normalize_rows(to_matrix(side["vector"])) for side in (queries, members)
    )
    # Fetch one extra neighbor, since the query itself may be among the members.
    indices, similarities = nearest_rows(query_matrix, member_matrix, k + 1)
    tags = queries["tag"].take(np.arange(len(indices)).repeat(indices.shape[1]))
    neighbors = members["tag"].take(indices.ravel())
    pairs = pa.table(
        {"tag": tags, "neighbor": neighbors, "similarity": similarities.ravel()}
    )
    return pairs.filter(pc.not_equal(tags, neighbors))
