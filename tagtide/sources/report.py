"""Read and write the dashboard's small JSON report of trends, clusters and recommendations."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.files import Location

MAX_SECTION_ROWS = 10_000

_REPORT_SCHEMA = """
    trend ARRAY<STRUCT<tag: STRING, count: BIGINT>>,
    clusters ARRAY<STRUCT<tag: STRING, cluster: INT>>,
    recommend MAP<STRING, ARRAY<ARRAY<STRING>>>
"""


class Report(NamedTuple):
    """The three report sections as DataFrames.

    ``trend`` is ``(tag, count, rank)``, ``clusters`` is ``(tag, cluster)`` and ``recommend`` is
    ``(tag, neighbor, similarity, rank)``, where a null neighbor means no recommendations.
    """

    trend: DataFrame
    clusters: DataFrame
    recommend: DataFrame


def write_report(report: Report, path: str) -> dict[str, int]:
    """Overwrite the report at ``path`` and return the number of entries in each section."""
    recommendations: dict[str, list] = {}
    for row in _collect_section(report.recommend, "tag", "rank"):
        neighbors = recommendations.setdefault(row.tag, [])
        if row.neighbor is not None:
            neighbors.append([row.neighbor, row.similarity])
    document = {
        "trend": [
            {"tag": r.tag, "count": r["count"]}
            for r in _collect_section(report.trend, "rank")
        ],
        "clusters": [
            {"tag": r.tag, "cluster": r.cluster}
            for r in _collect_section(report.clusters, "cluster", "tag")
        ],
        "recommend": recommendations,
    }
    Location(report.trend.sparkSession, path).write_text(json.dumps(document))
    return {section: len(entries) for section, entries in document.items()}


def read_report(spark: SparkSession, path: str) -> Report:
    """Read the report at ``path`` and flatten it into DataFrames. Supports multiline JSON."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"There is no dashboard report at {path}")
    document = spark.read.json(path, _REPORT_SCHEMA, multiLine=True, mode="FAILFAST")
    rank = (F.col("index") + 1).alias("rank")
    trend = document.select(F.posexplode("trend").alias("index", "entry")).select(
        "entry.*", rank
    )
    recommendations = (
        document.select(F.explode("recommend").alias("tag", "pairs"))
        .select("tag", F.posexplode_outer("pairs").alias("index", "pair"))
        .select(
            "tag",
            F.col("pair")[0].alias("neighbor"),
            F.col("pair")[1].cast("double").alias("similarity"),
            rank,
        )
    )
    return Report(trend, document.select(F.inline("clusters")), recommendations)


def _collect_section(df: DataFrame, *sort_cols: str) -> list[Row]:
    rows = df.orderBy(*sort_cols).take(MAX_SECTION_ROWS + 1)
    if len(rows) > MAX_SECTION_ROWS:
        raise ValueError(f"A report section holds at most {MAX_SECTION_ROWS} rows")
    return rows
