"""Predefined corpus jobs. Each takes a SparkSession and a data folder and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import quality
from tagtide.llm.host_reputation import (
    compute_host_reputation,
    is_junk_page,
    classify_urls,
)
from tagtide.llm.line_dedup import dedup_lines
from tagtide.llm.mixing import mix_sources, estimate_token_count
from tagtide.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tagtide.llm.packing import split_into_pieces, pack_pieces
from tagtide.llm.personal_data import find_personal_data
from tagtide.llm.prefix_forest import find_approximate_neighbors
from tagtide.llm.sentence_spans import remove_repeated_spans
from tagtide.llm.sharding import assign_shards, shard_for_key
from tagtide.llm.urls import UrlRule
from tagtide.sources.scratch import materialize

SHARDS = 16
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Access key formats vary. Contexts learned from the most common format help detect the others.
SEED_PATTERNS = {"key": "[0-9a-f]{32,}"}


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 equally weighted shards based only on their ids.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus a separator), ``text_crc32``, ``law``, ``shard``,
    ``slot``, and ``grown_shard``, the document's shard if a 17th were added.
    """
    metadata_df = read_corpus_table(spark, folder).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(_text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = shard_for_key(F.col("doc_id"), [1] * (SHARDS + 1))
    return assign_shards(metadata_df, "doc_id", [1] * SHARDS).withColumn(
        "grown_shard", grown_shard
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized mix whose source weights target 95% of the maximum entropy.

    Each source is limited to four epochs. Returns one row per sampled occurrence of a document:
    ``doc_id``, ``source``, ``n_tokens``, ``weight``, ``epoch`` and ``progress``.
    """
    n_tokens = estimate_token_count(F.col("text")).cast("long").alias("n_tokens")
    token_counts_df = materialize(
        read_corpus_table(spark, folder).select("doc_id", "source", n_tokens)
    )
    return mix_sources(token_counts_df, F.col("n_tokens"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its host's junk page rate.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and
    ``lower_bound``.
    """
    pages = read_corpus_table(spark, folder, "pages")
    reputation = compute_host_reputation(pages, is_junk_page(F.col("html")))
    return classify_urls(pages.select("page_id", "url"), reputation, URL_RULES).drop(
        "url"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.85.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    """
    return group_near_duplicates(
        _read_texts(spark, folder), SimilarityConfig(threshold=0.85)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens and report each piece's position.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset``.
    """
    pieces = split_into_pieces(_read_texts(spark, folder)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces.drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against the base rules and the thresholds for its language and source.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and the comma-separated ``failed_rules``.
    """
    documents = read_corpus_table(spark, folder).select(
        "doc_id", "text", *quality.GROUPS
    )
    stats_df = materialize(quality.add_text_stats(documents).drop("text"))
    thresholds = quality.fit_thresholds(quality.sketch_signals(stats_df))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    evaluated_df = quality.apply_quality_rules(stats_df, thresholds)
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear earlier in the same document or in one with a lower id.

    Returns ``doc_id``, the remaining ``text``, ``n_removed`` (sentences) and ``removed_chars``.
    """
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    cleaned_df = remove_repeated_spans(_read_texts(spark, folder))
    return cleaned_df.select(
        "doc_id", "text", "n_removed", removed_chars.alias("removed_chars")
    )


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find ten approximate nearest neighbors for each embedding whose id is divisible by 100.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance.
    """
    vectors = read_corpus_table(spark, folder, "embeddings")
    return find_approximate_neighbors(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines of 40 or more characters that occur in at least five documents.

    Each such line is retained only in the document with the largest id. Returns ``doc_id``,
    ``n_lines``, ``n_dropped`` and ``kept_sha256``, the digest of the remaining text.
    """
    digest = F.sha2(_text_bytes(), 256).alias("kept_sha256")
    return dedup_lines(_read_texts(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII and access keys in each document using format patterns and learned contexts.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` for the
    format matches; and ``spans``, which also includes all other matches as kind ``identifier``.
    Spans are serialized as comma-separated ``kind:start:end`` values.
    """

    def serialize_spans(spans: Column) -> Column:
        def serialize_span(span: Column) -> Column:
            kind = F.when(span["formatted"], span["kind"]).otherwise("identifier")
            return F.concat_ws(":", kind, span["start"], span["end"])

        return F.array_join(F.transform(spans, serialize_span), ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda span: span["formatted"])
    return find_personal_data(
        _read_texts(spark, folder), seed_shapes=SEED_PATTERNS
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


JOBS = (
    document_shards,
    source_mix,
    url_verdicts,
    near_duplicate_groups,
    packed_pieces,
    quality_verdicts,
    repeated_passages,
    embedding_neighbors,
    shared_lines,
    personal_data_spans,
)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder).select("doc_id", "text")


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")
