"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, regardless of their names. The first stage filters out
null and empty texts; later stages pass them through if present. Duplicate rows are retained until
near-dedup reduces them to one. Empty input produces empty output.

Run as a script to write the result:

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import quality
from tagtide.llm.jobs import read_corpus_table
from tagtide.llm.line_dedup import dedup_lines
from tagtide.llm.mixing import MixTarget, mix_sources, estimate_token_count
from tagtide.llm.near_duplicates import drop_near_duplicates
from tagtide.llm.packing import split_into_pieces, pack_pieces
from tagtide.session import build_session
from tagtide.sources.scratch import materialize, drop_materialized

# Mixing follows deduplication, so downsample large sources instead of upsampling small ones.
MIX = MixTarget(size=0.8, entropy=0.98, max_epochs=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules for their language and source.

    Text statistics are computed twice, once to fit the thresholds and once to apply them. This is
    cheaper than persisting or shuffling the texts between the two passes.
    """
    stats_df = quality.add_text_stats(_pack_extra_columns(docs))
    thresholds = quality.fit_thresholds(quality.sketch_signals(stats_df))
    return _unpack_extra_columns(
        quality.apply_quality_rules(stats_df, thresholds).filter("kept")
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents, and drop documents left blank as a result."""
    is_emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    cleaned_df = _unpack_extra_columns(
        dedup_lines(_pack_extra_columns(docs)).filter(~is_emptied)
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, balanced across sources as evenly as their sizes allow."""
    return _unpack_extra_columns(
        mix_sources(_pack_extra_columns(docs), estimate_token_count(F.col("text")), MIX)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its ``ids`` and offset in a 2,048-token sequence."""
    packed_df = pack_pieces(split_into_pieces(docs.select("doc_id", "text")))
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each one's output."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs, previous_df = materialize(stage(spark, docs, sf_dir)), docs
        drop_materialized(previous_df)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and nest the rest so result columns cannot replace them."""
    original = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", "lang", "source", original.alias("original"))


def _unpack_extra_columns(packed_df: DataFrame) -> DataFrame:
    restored_row = F.col("original").withField("text", F.col("text"))
    return packed_df.select(restored_row.alias("whole")).select("whole.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
