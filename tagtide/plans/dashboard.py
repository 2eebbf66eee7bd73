"""Jobs that write, read and serve the dashboard report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.ranking import collect_ranked_list
from tagtide.operators.recommendations import build_tag_picker
from tagtide.operators.tag_model import TagModel, union_sections
from tagtide.plans.inputs import read_corpus, read_model
from tagtide.sources.report import read_report, write_report
from tagtide.sources.scratch import resolve_output_folder

REPORT_FILE = "report.json"


def export_dashboard_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train vectors and overwrite ``report.json``, the only file that the dashboard needs.

    The report contains the trend, categories and recommendations. The returned DataFrame has the
    same data, with one row per popular tag.

    Columns: tag, rank, count, cluster, neighbors, similarities.
    """
    model = TagModel.learn(read_corpus(spark, folder))
    report = model.report()
    write_report(report, f"{resolve_output_folder(spark, output)}/{REPORT_FILE}")
    recommendations = report.recommend.groupBy("tag").agg(
        collect_ranked_list("neighbor").alias("neighbors"),
        collect_ranked_list("similarity").alias("similarities"),
    )
    ranked = model.popular.select("tag", "rank", "count")
    return ranked.join(report.clusters, "tag", "left").join(
        recommendations, "tag", "left"
    )


def read_dashboard_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a report from the imported vectors and read it back as the dashboard would.

    ``position`` is the rank within a list, or 0 for unordered sections and empty lists.

    Columns: section, tag, position, count, cluster, neighbor, similarity.
    """
    path = f"{resolve_output_folder(spark, output)}/{REPORT_FILE}"
    write_report(read_model(spark, folder).report(), path)
    position = F.coalesce("rank", F.lit(0)).alias("position")
    sections = union_sections(read_report(spark, path)._asdict())
    return sections.select(
        "section", "tag", position, "count", "cluster", "neighbor", "similarity"
    )


def recommendation_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Build an alphabetical tag menu with recommendations from the imported vectors.

    Tags with no recommendations are still included.

    Columns: tag, menu_position, neighbors, best_similarity.
    """
    return build_tag_picker(read_model(spark, folder).recommendations())
