"""Suggest an additional tag for each article based on the mean of its tag vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.vectors import vector_sum
from tagtide.operators.matrices import top_k_columns, to_matrix, normalize_rows
from tagtide.operators.tag_model import TagModel
from tagtide.operators.tags import explode_distinct_tags, popular_tags

MAX_BROADCAST_TAGS = 20_000

_SUGGESTIONS_SCHEMA = "id BIGINT, known_tags INT, suggestion STRING, similarity DOUBLE"


def suggest_tags(
    corpus: DataFrame, model: TagModel, common_tags: int = MAX_BROADCAST_TAGS
) -> DataFrame:
    """Return the popular tag closest to each article's mean vector, excluding its existing tags.

    Shuffling a vector for every tag mention would inflate the data about 50x. Instead, vectors for
    the ``common_tags`` most frequent tags are broadcast, and their mentions carry only the tag's
    rank. The remaining tags are joined; none of them is frequent enough to be a hot key.
    """
    common_tags = max(common_tags, model.popular_size)
    tag_ranks = popular_tags(model.frequency, common_tags).select("tag", "rank")
    broadcast_vectors = (
        model.vectors.join(F.broadcast(tag_ranks), "tag").toArrow().sort_by("tag")
    )
    mentions = explode_distinct_tags(corpus, "id").join(
        F.broadcast(tag_ranks), "tag", "left"
    )
    ranks_by_article = mentions.groupBy("id").agg(F.collect_set("rank").alias("ranks"))
    rare_tag_sums = (
        mentions.filter(F.col("rank").isNull())
        .distinct()
        .join(model.vectors, "tag")
        .groupBy("id")
        .agg(
            F.count("*").alias("joined_tags"),
            vector_sum(F.col("vector")).alias("joined_sum"),
        )
    )
    popular_size = model.popular_size

    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = broadcast_vectors.filter(pc.field("rank") <= popular_size)
        for batch in batches:
            if candidates.num_rows:
                yield from _suggest_for_batch(
                    batch, broadcast_vectors, candidates
                ).to_batches()

    return ranks_by_article.join(rare_tag_sums, "id", "left").mapInArrow(
        suggest, _SUGGESTIONS_SCHEMA
    )


def _find_mention_indices(
    articles: pa.RecordBatch, tags: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in ``articles`` and ``tags`` for every mention of a tag in ``tags``."""
    tag_idx = pc.index_in(articles["ranks"].flatten(), tags["rank"])
    article_idx = pc.list_parent_indices(articles["ranks"]).filter(tag_idx.is_valid())
    return article_idx.to_numpy(), tag_idx.drop_null().to_numpy()


def _suggest_for_batch(
    articles: pa.RecordBatch, broadcast_vectors: pa.Table, candidates: pa.Table
) -> pa.Table:
    vectors = to_matrix(broadcast_vectors["vector"])
    article_idx, tag_idx = _find_mention_indices(articles, broadcast_vectors)
    sums = np.zeros((articles.num_rows, vectors.shape[1]))
    np.add.at(sums, article_idx, vectors[tag_idx])
    rare_tag_counts = articles["joined_tags"].fill_null(0).to_numpy()
    if rare_tag_counts.any():
        sums[rare_tag_counts > 0] += to_matrix(articles["joined_sum"].drop_null())
    known_tag_counts = rare_tag_counts + np.bincount(
        article_idx, minlength=articles.num_rows
    )

    cosines = normalize_rows(sums) @ normalize_rows(to_matrix(candidates["vector"])).T
    mask_value = -2.0
    cosines[_find_mention_indices(articles, candidates)] = mask_value
    best_idx = top_k_columns(cosines, 1)[:, 0]
    similarity = cosines[np.arange(len(best_idx)), best_idx]
    suggestions = {
        "id": articles["id"],
        "known_tags": known_tag_counts.astype(np.int32),
        "suggestion": candidates["tag"].take(best_idx),
        "similarity": similarity,
    }
    return pa.table(suggestions).filter(
        (known_tag_counts > 0) & (similarity > mask_value)
    )
