"""The end-to-end batch pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.tag_model import TagModel
from tagtide.operators.tags import build_corpus
from tagtide.plans.collect import SOURCES, collect_source
from tagtide.plans.dashboard import REPORT_FILE
from tagtide.plans.leaderboards import LEADERBOARDS, register_source_table
from tagtide.session import run_concurrently
from tagtide.sources.published import PublishedTable
from tagtide.sources.report import write_report
from tagtide.sources.scratch import create_local_df, materialize, resolve_output_folder
from tagtide.sources.tables import get_json_snapshot, read_table


def full_batch_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the daily batch, from raw responses to the dashboard report.

    The three sources are ingested, registered and ranked concurrently, and the tag analysis starts
    only when all have succeeded. Each output is fully overwritten, so the job is safe to rerun
    after any failure.

    Columns: output, n_rows.
    """
    output_folder = resolve_output_folder(spark, output)

    def publish_table(name: str, df: DataFrame) -> int:
        return PublishedTable(spark, output_folder, name, df.schema).replace(df)

    def collect_and_rank(source: str) -> list[tuple[str, int]]:
        snapshot, row_count = collect_source(
            spark, folder, source, output_folder, as_of, strict
        )
        entity, rank_fn = LEADERBOARDS[source]
        leaderboard = rank_fn(
            register_source_table(
                spark, source, snapshot.location(), lasting=output is not None
            )
        )
        return [
            (source, row_count),
            (f"top_{entity}", publish_table(f"top_{entity}", leaderboard)),
        ]

    row_counts = [
        entry
        for entries in run_concurrently(spark, collect_and_rank, SOURCES)
        for entry in entries
    ]
    articles = get_json_snapshot(spark, output_folder, "articles").read()
    corpus = build_corpus(articles, read_table(spark, folder, "stop_tags"))
    model = TagModel.learn(materialize(corpus.select("clean_tags")))
    publish_table("tag_analysis", model.analysis())
    row_counts += write_report(model.report(), f"{output_folder}/{REPORT_FILE}").items()
    return create_local_df(spark, row_counts, "output STRING, n_rows BIGINT")
