"""Readers for the derived inputs shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.neighbors import filter_valid_vectors
from tagtide.operators.tag_model import TagModel
from tagtide.operators.tags import build_corpus, popular_tags, tag_frequency
from tagtide.sources.tables import read_table


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read the articles that have at least two technology tags after stop tag removal."""
    return build_corpus(
        read_table(spark, folder, "articles"), read_table(spark, folder, "stop_tags")
    )


def read_popular(spark: SparkSession, folder: str) -> DataFrame:
    """Return the materialized ranking of the most frequent tags in the corpus."""
    return popular_tags(tag_frequency(read_corpus(spark, folder)))


def read_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pretrained tag vectors, filtering out invalid ones."""
    return filter_valid_vectors(read_table(spark, folder, "pretrained_vectors"))


def read_model(
    spark: SparkSession, folder: str, corpus: DataFrame | None = None
) -> TagModel:
    """Build a model from the pretrained vectors and the corpus tag counts."""
    corpus = read_corpus(spark, folder) if corpus is None else corpus
    return TagModel(tag_frequency(corpus), read_vectors(spark, folder))
