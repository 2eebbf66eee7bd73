"""Top-n Jaccard similarity search that counts overlaps within tasks to avoid a pairwise join."""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tagtide.operators.ranking import top_n_per_key
from tagtide.session import parallelism

SETS_PER_BLOCK = 50_000
ELEMENTS_PER_BLOCK = 2_000_000


def jaccard(intersection_size: Column, size: Column, other_size: Column) -> Column:
    """Return the Jaccard similarity of two sets: intersection size over union size."""
    return intersection_size / (size + other_size - intersection_size)


def rank_by_jaccard(candidates: DataFrame, n: int) -> DataFrame:
    """Rank the top ``n`` neighbors per owner, using each pair's max ``together`` and ``jaccard``."""
    max_aggs = [F.max(name).alias(name) for name in ("together", "jaccard")]
    pairs = candidates.groupBy("owner", "neighbor").agg(*max_aggs)
    ranked = top_n_per_key(pairs, "owner", [F.desc("jaccard"), "neighbor"], n)
    return ranked.select("owner", "rank", "neighbor", "together", "jaccard")


def find_overlap_candidates(
    queries: DataFrame,
    targets: DataFrame,
    n: int,
    min_overlap: int,
    both_ways: bool = False,
) -> DataFrame:
    """Generate candidate pairs for :func:`rank_by_jaccard`.

    Both inputs are materialized tables of ``(owner, size, elements)``, where ``size`` may exceed
    the number of listed elements. A task takes one block from each side, finds overlaps with an
    inverted index and emits only the top ``n`` per query set. Each set is shuffled once per block
    of the other side. With ``both_ways``, the same task also emits each target set's top matches
    among the query sets.
    """

    def compute_num_blocks(sets: DataFrame) -> int:
        num_sets, num_elements = sets.agg(
            F.count("*"), F.sum(F.size("elements"))
        ).first()
        min_blocks = min(sqrt(parallelism(sets.sparkSession)), num_sets / 1000)
        return ceil(
            max(
                min_blocks,
                num_sets / SETS_PER_BLOCK,
                (num_elements or 0) / ELEMENTS_PER_BLOCK,
            )
        )

    def group_by_tile(
        sets: DataFrame, hash_axis: str, replica_axis: str
    ) -> GroupedData:
        tiled = sets.select(
            "owner",
            "size",
            "elements",
            F.pmod(F.hash("owner"), F.lit(num_blocks[hash_axis])).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks[replica_axis] - 1))).alias(
                replica_axis
            ),
        )
        return tiled.groupBy("row", "column")

    def find_matches(query_block: pa.Table, target_block: pa.Table) -> pa.Table:
        target_block = target_block.sort_by("owner")
        matches = list(_iter_top_overlaps(query_block, target_block, n, min_overlap))
        if not matches:
            return pa.table({})
        query_rows, target_rows, overlaps, scores = map(np.concatenate, zip(*matches))
        columns = [
            query_block["owner"].take(query_rows),
            target_block["owner"].take(target_rows),
            overlaps,
            scores,
        ]
        return pa.table(columns, ["owner", "neighbor", "together", "jaccard"])

    def search_tile(query_block: pa.Table, target_block: pa.Table) -> pa.Table:
        matches = find_matches(query_block, target_block)
        # Overlap is symmetric, so skip the reverse search if there are no matches.
        if both_ways and matches.num_rows:
            return pa.concat_tables([matches, find_matches(target_block, query_block)])
        return matches

    num_blocks = {
        "row": compute_num_blocks(queries),
        "column": compute_num_blocks(targets),
    }
    empty_result = queries.limit(0).selectExpr(
        "owner",
        "owner AS neighbor",
        "BIGINT(NULL) AS together",
        "DOUBLE(NULL) AS jaccard",
    )
    if not all(num_blocks.values()):
        return empty_result
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    target_tiles = group_by_tile(targets.toDF(*targets.columns), "column", "row")
    return (
        group_by_tile(queries, "row", "column")
        .cogroup(target_tiles)
        .applyInArrow(search_tile, empty_result.schema)
    )


def _iter_top_overlaps(
    queries: pa.Table, targets: pa.Table, n: int, min_overlap: int
) -> Iterator[tuple]:
    """Yield ``(query rows, target rows, overlaps, scores)`` for each query's top ``n`` matches."""
    target_elements, query_elements = (
        side["elements"].combine_chunks() for side in (targets, queries)
    )
    encoded = target_elements.flatten().dictionary_encode()
    target_codes = encoded.indices.to_numpy()
    posting_rows = target_elements.value_parent_indices().to_numpy()[
        target_codes.argsort(kind="stable")
    ]
    # The split leaves an empty trailing posting list, used for elements in no target set (code -1).
    postings = np.split(posting_rows, np.cumsum(np.bincount(target_codes)))
    query_codes = (
        pc.index_in(query_elements.flatten(), encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    self_match_rows = (
        pc.index_in(queries["owner"], targets["owner"]).fill_null(-1).to_numpy()
    )
    query_sizes = queries["size"].to_numpy()
    target_sizes = targets["size"].to_numpy()
    offsets = query_elements.offsets.to_numpy()
    for row in range(queries.num_rows):
        hits = np.concatenate(
            [postings[code] for code in query_codes[offsets[row] : offsets[row + 1]]]
        )
        if len(hits) < min_overlap:
            continue
        overlaps = np.bincount(hits)
        matches = np.flatnonzero(overlaps >= min_overlap)
        matches = matches[matches != self_match_rows[row]]
        scores = overlaps[matches] / (
            query_sizes[row] + target_sizes[matches] - overlaps[matches]
        )
        top_idx = np.flatnonzero(
            scores >= (np.partition(scores, -n)[-n] if len(scores) > n else 0)
        )
        top_idx = top_idx[np.argsort(-scores[top_idx], kind="stable")[:n]]
        yield np.full(len(top_idx), row), matches[top_idx], overlaps[
            matches[top_idx]
        ], scores[top_idx]
