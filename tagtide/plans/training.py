"""Jobs that train, evaluate and refresh tag embeddings."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.articles import (
    SEEN_TYPE,
    parse_article_versions,
    filter_pages_in_range,
    get_latest_versions,
)
from tagtide.operators.clustering import (
    assign_to_centres,
    centres_to_df,
    fit_kmeans,
    refine_centres,
)
from tagtide.operators.model_refresh import (
    get_current_articles,
    merge_versions,
    update_tag_vectors,
)
from tagtide.operators.recommendations import (
    count_holdout_hits,
    compute_neighbor_drift,
    split_by_time,
)
from tagtide.operators.skipgram import NUM_EPOCHS
from tagtide.operators.tag_model import TagModel, union_sections
from tagtide.operators.tags import STARTER_TAGS, build_corpus
from tagtide.plans.inputs import read_corpus, read_model, read_vectors
from tagtide.sources.scratch import (
    create_local_df,
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    drop_materialized,
)
from tagtide.sources.stored import Snapshot
from tagtide.sources.tables import read_table, read_tables

_STORED_MODEL_SCHEMA = f"""
    tag STRING, count BIGINT, change STRING, shift DOUBLE, previous_cluster INT, cluster INT,
    vector ARRAY<DOUBLE>, id BIGINT, seen {SEEN_TYPE}, tags ARRAY<STRING>, section STRING
"""
_SECTION_COLUMNS = {
    "tag": ["tag", "count", "change", "shift", "previous_cluster", "cluster", "vector"],
    "centre": ["cluster", "vector"],
    "article": ["id", "seen", "tags"],
}


def train_tag_embeddings(
    spark: SparkSession, folder: str, passes: int = NUM_EPOCHS
) -> DataFrame:
    """Train 50-dimensional skip-gram embeddings for corpus tags that occur at least five times.

    Tags that appear in similar contexts get similar vectors. Training is deterministic.

    Columns: tag, count, vector.
    """
    model = TagModel.learn(read_corpus(spark, folder), passes=passes)
    return model.frequency.join(model.vectors, "tag")


def analyze_tags(
    spark: SparkSession, folder: str, tags: Sequence[str] = STARTER_TAGS
) -> DataFrame:
    """Train a single model and report tag trends, clusters and nearest neighbors.

    The ``trend`` section holds the 20 most frequent tags, ``cluster`` the cluster assignments of
    the popular tags, and ``neighbor`` the eight nearest neighbors of each query tag.

    Columns: section, tag, rank, count, cluster, neighbor, similarity.
    """
    return TagModel.learn(read_corpus(spark, folder)).analysis(tags)


def evaluate_embeddings_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Train embeddings and evaluate them on a four-week holdout set of articles.

    For each of the 40 most frequent tags, a hit is a held-out article that contains both the tag
    and one of its six nearest popular tags.

    Columns: tag, neighbors, test_articles, hits.
    """
    train_df, test_df = split_by_time(read_corpus(spark, folder))
    return count_holdout_hits(TagModel.learn(train_df), test_df)


def embedding_neighbor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each popular tag's neighbors between the pretrained and newly trained vectors.

    A small ``overlap`` means that replacing the model would change that tag's recommendations.

    Columns: tag, old_neighbors, new_neighbors, overlap.
    """
    new_model = TagModel.learn(read_corpus(spark, folder))
    return compute_neighbor_drift(
        TagModel(new_model.frequency, read_vectors(spark, folder)), new_model
    )


def refresh_tag_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the tag vectors and clusters with newly crawled articles.

    The first run starts from the pretrained vectors, and later runs resume from ``tag_model``. New
    tags are initialized from their co-occurring tags, and existing vectors are adjusted slightly.
    Clustering is warm-started from the previous centroids, which keeps cluster ids stable.

    Vectors, centroids and the applied article versions are stored in a single write. A run that
    finds no newer versions is a no-op and returns the same rows.

    Columns: tag, count, change, shift, previous_cluster, cluster, vector.
    """
    snapshot = Snapshot(
        spark, f"{resolve_output_folder(spark, output)}/tag_model", _STORED_MODEL_SCHEMA
    )
    snapshot_exists = snapshot.exists()
    applied_versions = _read_section(snapshot, "article")
    pages = filter_pages_in_range(read_table(spark, folder, "article_pages"))
    crawled_versions = get_latest_versions(
        parse_article_versions(pages).select(applied_versions.columns)
    )
    versions, metrics = materialize_with_metrics(
        merge_versions(applied_versions, crawled_versions), new=F.count_if("is_new")
    )
    if snapshot_exists and not metrics["new"]:
        return _read_section(snapshot, "tag")

    if snapshot_exists:
        vectors = _read_section(snapshot, "tag").select("tag", "vector")
        previous_centres = np.array(
            [row.vector for row in sorted(_read_section(snapshot, "centre").collect())]
        )
    else:
        vectors, previous_centres = _load_imported_model(spark, folder)
    articles, stop_tags = read_tables(spark, folder, "articles", "stop_tags")
    corpus = build_corpus(get_current_articles(articles, versions), stop_tags)
    corpus = materialize(corpus.select("clean_tags", "is_new"))
    tags = materialize(update_tag_vectors(vectors, corpus))
    model = TagModel(
        tags.select("tag", "count").filter("count > 0"), tags.select("tag", "vector")
    )
    centres = refine_centres(model.popular_vectors, previous_centres)

    previous_assignments = assign_to_centres(vectors, previous_centres).selectExpr(
        "tag", "cluster AS previous_cluster"
    )
    new_assignments = assign_to_centres(model.vectors, centres).select("tag", "cluster")
    sections = {
        "tag": tags.join(previous_assignments, "tag", "left").join(
            new_assignments, "tag"
        ),
        "centre": centres_to_df(spark, centres).toDF("cluster", "vector"),
        "article": versions.drop("is_new"),
    }
    snapshot.replace(union_sections(sections), partition_by=["section"])
    drop_materialized(versions, corpus, tags)
    return _read_section(snapshot, "tag")


def _read_section(snapshot: Snapshot, section: str) -> DataFrame:
    df = (
        snapshot.read()
        if snapshot.exists()
        else create_local_df(snapshot.spark, [], snapshot.schema)
    )
    return df.filter(F.col("section") == section).select(_SECTION_COLUMNS[section])


def _load_imported_model(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, np.ndarray]:
    """Return the pretrained vectors and the k-means centroids fitted on the popular tags."""
    model = read_model(spark, folder)
    if model.popular_vectors.isEmpty():
        raise ValueError("There is no model to refresh: no popular tag has a vector")
    return model.vectors, np.array(fit_kmeans(model.popular_vectors).clusterCenters())
