"""Technology categories from Euclidean k-means on unit vectors. Centres are not renormalized."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.vectors import euclidean_distance, l2_normalize, vector_sum
from tagtide.operators.matrices import (
    nearest_centres,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from tagtide.session import run_concurrently
from tagtide.sources.scratch import cached, create_local_df

NUM_CATEGORIES = 8
SEED = 42
MAX_STEPS = 1000
MAX_COLLECTED_SUMS = 100_000

CENTRES_SCHEMA = "cluster INT, centre ARRAY<DOUBLE>"
_ASSIGNMENT_SCHEMA = "tag STRING, cluster INT, distance DOUBLE"


def fit_kmeans(
    vectors: DataFrame, k: int = NUM_CATEGORIES, seed: int = SEED
) -> KMeansModel:
    """Fit k-means to full convergence, so that every tag is nearest to its own cluster's mean."""
    # Unlike the block solver, the row solver handles fewer than k distinct vectors.
    kmeans = KMeans(k=k, seed=seed, tol=0.0, maxIter=MAX_STEPS, solver="row")
    model = kmeans.setPredictionCol("cluster").fit(_with_features(vectors))
    if model.summary.numIter >= MAX_STEPS:
        raise RuntimeError(f"k-means has not settled after {MAX_STEPS} steps")
    return model


def cluster_vectors(
    vectors: DataFrame, k: int = NUM_CATEGORIES, seed: int = SEED
) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its ``distance`` to that cluster's mean.

    Fewer than ``k`` distinct vectors produce fewer clusters.
    """
    if vectors.isEmpty():
        return vectors.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    model = fit_kmeans(vectors, k, seed)
    centres = centres_to_df(vectors.sparkSession, np.array(model.clusterCenters()))
    assigned = model.transform(_with_features(vectors)).join(
        F.broadcast(centres), "cluster"
    )
    distance = euclidean_distance(l2_normalize(F.col("vector")), F.col("centre"))
    return assigned.select(*vectors.columns, "cluster", distance.alias("distance"))


def centres_to_df(spark: SparkSession, centres: np.ndarray) -> DataFrame:
    """Convert the centres to a ``(cluster, centre)`` DataFrame."""
    return create_local_df(spark, enumerate(centres.tolist()), CENTRES_SCHEMA)


def collect_category_members(clustered: DataFrame) -> DataFrame:
    """Group popular tags by cluster as ``(category, n_tags, tags, tag_text)``, numbered from 1."""
    members = clustered.groupBy("cluster").agg(
        F.sort_array(F.collect_list("tag")).alias("tags")
    )
    return members.select(
        (F.col("cluster") + 1).alias("category"),
        F.array_size("tags").alias("n_tags"),
        "tags",
        F.array_join("tags", ", ").alias("tag_text"),
    )


def score_category_counts(
    vectors: DataFrame, k_values: Iterable[int] = range(2, 13), seed: int = SEED
) -> DataFrame:
    """Score each cluster count by silhouette, returning ``(k, tag, cluster, silhouette, chosen)``.

    Counts greater than the number of distinct unit vectors are skipped.
    """
    points = _with_features(vectors)
    n_distinct = vectors.select(l2_normalize(F.col("vector"))).distinct().count()
    k_values = [k for k in k_values if k <= n_distinct]

    def fit_and_score(k: int) -> tuple[float, DataFrame]:
        predictions = fit_kmeans(vectors, k, seed).transform(points)
        return (
            ClusteringEvaluator(predictionCol="cluster").evaluate(predictions),
            predictions,
        )

    results = dict(
        zip(k_values, run_concurrently(vectors.sparkSession, fit_and_score, k_values))
    )
    best_k = min(results, key=lambda k: (-results[k][0], k), default=None)
    scored_dfs = [
        predictions.select(
            F.lit(k), "tag", "cluster", F.lit(silhouette), F.lit(k == best_k)
        )
        for k, (silhouette, predictions) in results.items()
    ]
    schema = "k INT, tag STRING, cluster INT, silhouette DOUBLE, chosen BOOLEAN"
    return reduce(
        DataFrame.union, scored_dfs, create_local_df(vectors.sparkSession, [], schema)
    )


def refine_centres(
    vectors: DataFrame, centres: np.ndarray, steps: int | None = None
) -> np.ndarray:
    """Run k-means from the given initial centres (unsupported in MLlib), preserving their order.

    Runs for up to ``steps`` iterations if given, otherwise until convergence. Each iteration is one
    scan in which every task sums its vectors per cluster. Empty clusters keep their centres.
    """
    vectors = vectors.select("vector")
    can_collect = vectors.rdd.getNumPartitions() * len(centres) <= MAX_COLLECTED_SUMS
    for _ in range(steps or MAX_STEPS):
        sums = _compute_partial_sums(vectors, centres)
        sums = (
            sums if can_collect else _merge_partial_sums(sums, centres.shape[1] + 1)
        ).toArrow()
        totals = np.zeros((len(centres), centres.shape[1] + 1))
        np.add.at(totals, sums["cluster"].to_numpy(), to_matrix(sums["total"]))
        counts = totals[:, -1:]
        new_centres = np.where(
            counts > 0, totals[:, :-1] / np.maximum(counts, 1), centres
        )
        if np.allclose(new_centres, centres, rtol=0, atol=1e-15):
            return centres
        centres = new_centres
    if not steps:
        raise RuntimeError(f"k-means has not settled after {MAX_STEPS} steps")
    return centres


def assign_to_centres(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Assign each unit vector to its nearest centre, returning ``(tag, cluster, distance)``."""

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = normalize_rows(to_matrix(batch["vector"]))
            clusters = nearest_centres(points, centres).astype(np.int32)
            distances = np.linalg.norm(points - centres[clusters], axis=1)
            yield pa.record_batch(
                {"tag": batch["tag"], "cluster": clusters, "distance": distances}
            )

    return vectors.select("tag", "vector").mapInArrow(
        assign_clusters, _ASSIGNMENT_SCHEMA
    )


def cluster_from_anchors(
    vectors: DataFrame, anchors: DataFrame, steps: int = 20
) -> DataFrame:
    """Cluster ``vectors`` with the pinned ``anchors`` as initial centres, in ``rank`` order."""
    initial_centres = normalize_rows(
        to_matrix(anchors.toArrow().sort_by("rank")["vector"])
    )
    if not len(initial_centres):
        return create_local_df(vectors.sparkSession, [], _ASSIGNMENT_SCHEMA)
    with cached(vectors.select("vector")) as points:
        return assign_to_centres(
            vectors, refine_centres(points, initial_centres, steps)
        )


def _with_features(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn(
        "features", array_to_vector(l2_normalize(F.col("vector")))
    )


def _compute_partial_sums(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Sum unit vectors per partition and cluster. The last element of ``total`` is their count."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centres), centres.shape[1] + 1))
        for batch in batches:
            points = normalize_rows(to_matrix(batch["vector"]))
            points_with_count = np.column_stack([points, np.ones(len(points))])
            np.add.at(totals, nearest_centres(points, centres), points_with_count)
        yield pa.record_batch(
            {"cluster": np.arange(len(centres)), "total": to_list_array(totals)}
        )

    return vectors.mapInArrow(sum_partition, "cluster BIGINT, total ARRAY<DOUBLE>")


def _merge_partial_sums(sums: DataFrame, size: int) -> DataFrame:
    return sums.groupBy("cluster").agg(
        vector_sum(F.col("total"), size=size).alias("total")
    )
