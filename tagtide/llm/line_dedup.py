"""Remove lines shared by many documents, such as menus and notices, using DataFrame functions."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.reuse import bind
from tagtide.llm.line_index import LineIndex
from tagtide.llm.rows import (
    DOCUMENT_KEYS,
    MIN_ID,
    hint_text_join,
    field,
    look_up,
    unwrap_rows,
    wrap_documents,
)
from tagtide.sources.files import ManagedFolder
from tagtide.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    drop_materialized,
    shared_folder,
)


def dedup_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Deduplicate lines that occur in at least ``min_documents`` documents.

    Each such line is retained only in the document with the largest ``doc_id``. The corpus is
    loaded into a temporary :class:`LineIndex` in ``batches`` descending id ranges; the batch count
    does not affect the result. See :func:`drop_frequent_lines` for the output columns. To process
    crawls incrementally, maintain a persistent index and call the same steps.
    """
    spark = documents.sparkSession
    lines = materialize(hash_lines(documents, min_chars))
    folder = ManagedFolder(spark, shared_folder(spark), "tagtide-lines")
    try:
        index = LineIndex(spark, folder.path, min_documents)
        quantiles = lines.approxQuantile(
            "id", [batch_id / batches for batch_id in range(batches)], 0.01
        )
        lower_bounds = {int(quantile) for quantile in quantiles[1:] if quantile < 2**63}
        remaining_df = lines
        for batch_id, lower_bound in enumerate(
            sorted(lower_bounds | {MIN_ID}, reverse=True)
        ):
            index.add(remaining_df.filter(F.col("id") >= lower_bound), batch_id)
            remaining_df = lines.filter(F.col("id") < lower_bound)
        return drop_frequent_lines(documents, lines, index)
    finally:
        folder.remove()
        drop_materialized(lines)


def hash_lines(documents: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return ``(id, version, line, hash)`` for lines with keys of ``min_chars`` or more characters.

    The key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased.
    """
    trimmed = F.transform(_split_lines(), lambda line: F.btrim(line, F.lit(whitespace)))
    lines = wrap_documents(documents).select(
        *DOCUMENT_KEYS, F.posexplode(trimmed).alias("line", "key")
    )
    key = F.col("key")
    # For ASCII-only text, ``lower`` is equivalent to ``translate`` and much faster.
    normalized_key = F.when(
        F.octet_length(key) == F.length(key), F.lower(key)
    ).otherwise(F.translate(key, ascii_uppercase, ascii_lowercase))
    eligible_df = lines.filter(F.length(key) >= min_chars)
    return eligible_df.select(
        *DOCUMENT_KEYS, "line", F.unhex(F.md5(normalized_key)).alias("hash")
    )


def drop_frequent_lines(
    documents: DataFrame, lines: DataFrame, index: LineIndex
) -> DataFrame:
    """Remove the index's frequent lines from ``text`` and add ``n_lines`` and ``n_dropped``.

    ``lines`` is the output of :func:`hash_lines` for the documents. A line's ``keeper`` document
    retains all its occurrences. Null or empty text counts as one empty line and is left unchanged;
    text with every line removed becomes empty. Rows that share a ``doc_id`` count as one document
    and are all retained.
    """
    frequent_df, n_frequent = materialize_with_count(index.frequent_lines())
    matched_df = look_up(lines, frequent_df, n_frequent, ["hash"])
    duplicates_by_document = matched_df.filter(F.col("id") != F.col("keeper")).groupBy(
        *DOCUMENT_KEYS
    )
    lines_to_drop, metrics = materialize_with_metrics(
        duplicates_by_document.agg(F.collect_set("line").alias("dropped")),
        entries=F.sum(F.size("dropped")),
    )
    drop_materialized(frequent_df)

    def join_retained_lines(text_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(retained_indices, lambda i: text_lines[i]), "\n"
        )

    lines_to_drop = hint_text_join(lines_to_drop, metrics["entries"] or 0)
    is_unchanged = F.col("dropped").isNull()
    return unwrap_rows(
        wrap_documents(documents).join(lines_to_drop, DOCUMENT_KEYS, "left"),
        text=F.when(is_unchanged, field("text")).otherwise(
            bind(_split_lines(), join_retained_lines)
        ),
        n_lines=F.size(_split_lines()).cast("long"),
        n_dropped=F.when(is_unchanged, 0).otherwise(F.size("dropped")).cast("long"),
    )


def _split_lines() -> Column:
    return F.split(F.coalesce(field("text"), F.lit("")), "\n")
