"""Group near-duplicate documents using a chosen-path similarity join on their word shingles.

Documents with identical shingle sets share one representative. Chosen-path trees bucket similar
sets together, sketch comparisons generate candidate pairs, and only pairs verified on the full sets
become links. Tree construction and candidate generation use only the sketches, not the texts.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.chosen_path import build_chosen_path_leaves
from tagtide.llm.leaf_pairs import (
    generate_candidate_pairs,
    find_unfinished_leaves,
    build_unresolved_blocks,
)
from tagtide.llm.rows import (
    DOCUMENT_KEYS,
    MIN_ID,
    hint_text_join,
    field,
    unwrap_rows,
    wrap_documents,
)
from tagtide.llm.shingles import are_similar, sketch_text
from tagtide.operators.components import connected_components
from tagtide.operators.graph import Graph
from tagtide.operators.skew import (
    find_hot_keys_from_counts,
    skip_skew_detection_if_small,
    salted_join,
)
from tagtide.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    drop_materialized,
)

FIRST_REACH, REACH_GROWTH = 2, 8
LEAVES_PER_BLOCK = 4

_PAIR_KEYS = ["low", "high"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents with a shingle Jaccard similarity of at least ``threshold``.

    There are no false positives, and a pair exactly at the threshold is found with probability
    ``recall``. Tree nodes with up to ``leaf_size`` sets are compared exhaustively.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and the document with
    that id is marked ``kept``. Null, empty and blank texts are never linked. Duplicate rows get the
    same result. A null ``doc_id`` sorts first.
    """
    return _assign_components(wrap_documents(documents), config).select(
        F.nullif("id", F.lit(MIN_ID)).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.nullif("first.id", F.lit(MIN_ID)).alias("component_id"),
        (F.col("first.id") == F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`group_near_duplicates` group, even when rows share an id."""
    wrapped_df = wrap_documents(documents)
    components = _assign_components(wrapped_df, config)
    is_duplicate = F.bool_or(F.col("first") != F.struct(*DOCUMENT_KEYS)).alias("loses")
    key_stats = components.groupBy(*DOCUMENT_KEYS).agg(
        is_duplicate, F.count("*").alias("rows")
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_stats.filter(F.col("loses") | (F.col("rows") > 1)),
        keys=F.count("*"),
        repeated=F.count_if(~F.col("loses")),
    )
    drop_materialized(components)
    deduplicated_df = wrapped_df.join(
        hint_text_join(duplicate_keys, metrics["keys"]), DOCUMENT_KEYS, "left_anti"
    )
    if metrics["repeated"]:
        repeated_keys = hint_text_join(
            duplicate_keys.filter(~F.col("loses")), metrics["repeated"]
        )
        deduplicated_df = deduplicated_df.union(
            wrapped_df.join(repeated_keys, DOCUMENT_KEYS, "left_semi").dropDuplicates(
                DOCUMENT_KEYS
            )
        )
    return unwrap_rows(deduplicated_df)


def _assign_components(wrapped_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(id, version, size, first)`` per row; ``first`` is its component's smallest key."""
    sketch = sketch_text(field("text"), config.shingle_words, config.seed).alias(
        "sketch"
    )
    sketches = materialize(
        wrapped_df.select(*DOCUMENT_KEYS, sketch).select(*DOCUMENT_KEYS, "sketch.*")
    )
    sets, n_sets = materialize_with_count(_deduplicate_sets(sketches))
    label_mappings = _link_similar_sets(wrapped_df, sets, n_sets, config)

    labeled_df = sets.select("fingerprint", *DOCUMENT_KEYS, F.col("set").alias("label"))
    for label_mapping in label_mappings:
        labeled_df = _relabel(labeled_df, label_mapping, n_sets)
    representatives = labeled_df.groupBy("label").agg(
        F.min(F.struct(*DOCUMENT_KEYS)).alias("first")
    )
    set_components = salted_join(
        labeled_df.drop(*DOCUMENT_KEYS),
        representatives,
        ["label"],
        hot=skip_skew_detection_if_small(n_sets),
    )

    rows = sketches.drop("signature", "parity")
    has_words = F.col("size") > 0
    hot_keys = find_hot_keys_from_counts(sets, ["fingerprint"], "copies")
    grouped_df = salted_join(
        rows.filter(has_words), set_components, ["fingerprint"], hot=hot_keys
    )
    singletons = rows.filter(~has_words).select(
        *DOCUMENT_KEYS, "size", F.struct(*DOCUMENT_KEYS)
    )
    components = materialize(
        grouped_df.select(*DOCUMENT_KEYS, "size", "first").union(singletons)
    )
    drop_materialized(sketches, sets, *label_mappings)
    return components


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a representative document.

    The generated ``set`` ids are nondeterministic, so the result must be materialized.
    """
    by_fingerprint = sketches.filter(F.col("size") > 0).groupBy("fingerprint")
    representative = F.min(
        F.struct(*DOCUMENT_KEYS, "size", "signature", "parity")
    ).alias("example")
    set_id = F.monotonically_increasing_id().alias("set")
    return by_fingerprint.agg(representative, F.count("*").alias("copies")).select(
        set_id, "fingerprint", "copies", "example.*"
    )


def _link_similar_sets(
    wrapped_df: DataFrame, sets: DataFrame, n_sets: int, config: SimilarityConfig
) -> list[DataFrame]:
    """Return ``(node, label)`` mappings that, applied in order, map each set to its component.

    A near-duplicate cluster has quadratically many links, but a few per member suffice to connect
    it. Each pass therefore verifies only the top candidate pairs between the current components.
    The per-set candidate limit starts at ``FIRST_REACH`` and is multiplied by ``REACH_GROWTH``
    after each pass, until a pass omits no candidates.
    """
    threshold = config.threshold
    leaf_size = config.leaf_size
    is_similar = are_similar(
        F.col("texts")[0], F.col("texts")[1], config.shingle_words, threshold
    )
    leaves = build_chosen_path_leaves(sets, n_sets, threshold, config.recall, leaf_size)
    sets = _filter_candidate_sets(sets, leaves)
    texts = _materialize_set_texts(sets, wrapped_df)
    members = leaves.withColumn("label", F.col("set"))
    materialized_dfs = [leaves]
    label_mappings = []
    verified_dfs = []
    candidate_limit = FIRST_REACH
    unfinished_leaves = None
    while True:
        # Small blocks connect a cluster cheaply in the first pass. Later passes compare blocks
        # pairwise, so fewer, larger blocks are more efficient.
        block_size = (
            leaf_size
            if candidate_limit == FIRST_REACH
            else LEAVES_PER_BLOCK * leaf_size
        )
        blocks, required_limit = build_unresolved_blocks(
            members, block_size, unfinished_leaves
        )
        drop_materialized(*materialized_dfs)
        members = blocks.select("leaf", "set", "label")
        materialized_dfs = [blocks]
        if not required_limit:
            break
        candidates, candidate_metrics = materialize_with_metrics(
            generate_candidate_pairs(blocks, sets, threshold, candidate_limit),
            pairs=F.count("*"),
            rank=F.max("rank"),
        )
        unfinished_leaves = find_unfinished_leaves(blocks, candidates, candidate_limit)
        materialized_dfs.append(candidates)
        if candidate_metrics["pairs"]:
            pairs = _texts_of_pairs(
                _filter_unverified_pairs(candidates, verified_dfs),
                candidate_metrics["pairs"],
                texts,
            )
            similarity_df = pairs.withColumn("similar", is_similar).drop("texts")
            verified_df, link_metrics = materialize_with_metrics(
                similarity_df, links=F.count_if("similar")
            )
            verified_dfs.append(verified_df)
            if link_metrics["links"]:
                label_mappings.append(
                    _compute_label_merges(verified_df.filter("similar"))
                )
                members = _relabel(members, label_mappings[-1], n_sets)
        if (
            required_limit <= candidate_limit
            and (candidate_metrics["rank"] or 0) < candidate_limit
        ):
            break
        candidate_limit *= REACH_GROWTH
    drop_materialized(sets, texts, *materialized_dfs, *verified_dfs)
    return label_mappings


def _compute_label_merges(links: DataFrame) -> DataFrame:
    graph = Graph.from_edges(links.select("label", "partner_label", F.lit(1)))
    components = connected_components(graph)
    drop_materialized(graph.links)
    return components


def _filter_unverified_pairs(
    candidates: DataFrame, verified_dfs: list[DataFrame]
) -> DataFrame:
    low = F.least("set", "partner")
    high = F.greatest("set", "partner")
    pairs = candidates.select(
        low.alias("low"), high.alias("high"), "label", "partner_label"
    )
    return (
        pairs.join(reduce(DataFrame.union, verified_dfs), _PAIR_KEYS, "left_anti")
        if verified_dfs
        else pairs
    )


def _filter_candidate_sets(sets: DataFrame, leaves: DataFrame) -> DataFrame:
    """Materialize only the sets that share a leaf with another, so later passes shuffle less."""
    candidate_ids, n_candidates = materialize_with_count(
        leaves.select("set").distinct()
    )
    candidate_sets = materialize(
        sets.join(hint_text_join(candidate_ids, n_candidates), "set", "left_semi")
    )
    drop_materialized(candidate_ids)
    return candidate_sets


def _materialize_set_texts(sets: DataFrame, wrapped_df: DataFrame) -> DataFrame:
    """Materialize ``(set, text)`` so the corpus is joined only once across all passes."""
    set_keys = hint_text_join(sets.select("set", *DOCUMENT_KEYS), sets.count())
    set_texts = wrapped_df.join(set_keys, DOCUMENT_KEYS).select(
        "set", field("text").alias("text")
    )
    return materialize(set_texts.dropDuplicates(["set"]))


def _texts_of_pairs(pairs: DataFrame, n_pairs: int, texts: DataFrame) -> DataFrame:
    """Add a ``texts`` array containing one text for each of the pair's two sets."""
    endpoints = hint_text_join(
        pairs.withColumn("set", F.explode(F.array(*_PAIR_KEYS))), 2 * n_pairs
    )
    joined_df = salted_join(
        endpoints, texts, ["set"], hot=skip_skew_detection_if_small(n_pairs)
    )
    return joined_df.groupBy(*pairs.columns).agg(F.collect_list("text").alias("texts"))


def _relabel(rows: DataFrame, label_mapping: DataFrame, n_sets: int) -> DataFrame:
    joined_df = salted_join(
        rows,
        label_mapping.toDF("label", "merged"),
        ["label"],
        "left",
        skip_skew_detection_if_small(n_sets),
    )
    return joined_df.withColumn("label", F.coalesce("merged", "label")).drop("merged")
