"""Detect personal data (PII) by format, then bootstrap more matches from context patterns.

Emails, IP addresses, card numbers and phone numbers in standard formats are the seeds. The tokens
around a mention form context patterns, such as ``me on <>``. Confidence is propagated iteratively
over the bipartite graph of patterns and values: a pattern is trusted if most of its values are
known to be of one kind, and its remaining values are then labeled with that kind at a lower
confidence. Newly labeled values support further patterns in the next iteration. The implementation
uses only DataFrame functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.reuse import bind
from tagtide.llm.identifiers import CANDIDATE, FORMATS, find_mentions
from tagtide.llm.rows import (
    DOCUMENT_KEYS,
    hint_text_join,
    field,
    unwrap_rows,
    wrap_documents,
)
from tagtide.operators.skew import (
    find_hot_keys,
    skip_skew_detection_if_small,
    salted_join,
)
from tagtide.sources.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    drop_materialized,
)


@dataclass(frozen=True)
class Trust:
    """Parameters that determine when a context pattern is trusted.

    A pattern's confidence for a kind is the total confidence of its distinct values of that kind,
    divided by the sum of its distinct value count and the smoothing term ``doubt``. A pattern is
    trusted at or above ``min_confidence``, and the values it discovers get ``decay`` times its
    confidence. Confidence decays with each hop from the seeds, which ensures termination and limits
    semantic drift.
    """

    min_confidence: float = 0.6
    doubt: float = 3.0
    decay: float = 0.9

    def __post_init__(self) -> None:
        if not (
            0 < self.min_confidence <= 1 and 0 < self.decay < 1 and self.doubt >= 0
        ):
            raise ValueError(
                "Trust needs 0 < min_confidence <= 1, 0 < decay < 1 and doubt >= 0"
            )


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    seed_shapes: Mapping[str, str] | None = None,
    trust: Trust = Trust(),
) -> DataFrame:
    """Add the detected ``spans`` and a ``redacted`` text with each span replaced by ``[kind]``.

    A span is ``(kind, start, end, confidence, formatted)``, with code point offsets and an
    exclusive end. Spans are sorted by start, then by kind in ``FORMATS`` order; only format matches
    can overlap. Additional kinds, such as customer numbers, can be seeded with ``(kind, value)``
    rows in ``seeds``, or with ``seed_shapes``, which maps a kind to a regex for the entire value.

    Null and empty texts have no spans and are left unchanged. Duplicate rows get the same spans,
    and each distinct value counts once per pattern. Ties between kinds are broken in favor of the
    name that sorts last.
    """
    wrapped = wrap_documents(documents)
    mentions, n_mentions = materialize_with_count(find_mentions(wrapped))
    format_matches = mentions.filter(F.col("kind") != CANDIDATE)
    is_candidate = F.col("kind") == CANDIDATE
    labeled = format_matches.select("kind", "value")
    if seeds is not None:
        labeled = labeled.union(seeds.select("kind", "value").dropna())
    for kind, regex in (seed_shapes or {}).items():
        regex_matches = mentions.filter(
            is_candidate & F.col("value").rlike(rf"\A(?:{regex})\z")
        )
        labeled = labeled.union(regex_matches.select(F.lit(kind), "value"))
    labeled = bootstrap_from_seeds(mentions, labeled, trust)

    span_keys = [*DOCUMENT_KEYS, "start", "end"]
    candidates = mentions.filter(is_candidate).select(*span_keys, "value")
    inferred = salted_join(
        candidates, labeled, ["value"], hot=skip_skew_detection_if_small(n_mentions)
    )
    detections = inferred.select(
        *span_keys, "kind", "confidence", F.lit(False).alias("formatted")
    ).union(format_matches.select(*span_keys, "kind", F.lit(1.0), F.lit(True)))
    spans, metrics = materialize_with_metrics(
        _collect_document_spans(detections), entries=F.sum(F.size("found"))
    )
    drop_materialized(mentions, labeled)

    def to_output_span(span: Column) -> Column:
        names = ("kind", "start", "end", "confidence", "formatted")
        return F.struct(*(span[name].alias(name) for name in names))

    return unwrap_rows(
        wrapped.join(
            hint_text_join(spans, metrics["entries"] or 0), DOCUMENT_KEYS, "left"
        ),
        spans=F.coalesce(F.transform("found", to_output_span), F.array()),
        redacted=F.when(F.col("found").isNull(), field("text")).otherwise(
            _redact_text()
        ),
    )


def bootstrap_from_seeds(
    mentions: DataFrame, seeds: DataFrame, trust: Trust = Trust()
) -> DataFrame:
    """Return ``(value, kind, confidence)`` for the ``(kind, value)`` seeds and inferred values."""
    edges = mentions.select(
        F.explode(_context_patterns()).alias("pattern"), "value"
    ).distinct()
    edges, n_edges = materialize_with_count(edges)
    hot_keys = {
        column: (
            find_hot_keys(edges, [column])
            if skip_skew_detection_if_small(n_edges) is None
            else {}
        )
        for column in edges.columns
    }
    labeled, n_labeled = materialize_with_count(
        _select_most_confident(seeds.withColumn("confidence", F.lit(1.0)))
    )
    while True:
        # Unlabeled values have a null kind here and lower their pattern's score for every kind.
        votes = salted_join(edges, labeled, ["value"], "left", hot_keys["value"])
        support_by_kind = votes.groupBy("pattern", "kind").agg(
            F.sum("confidence").alias("support"), F.count("*").alias("values")
        )
        n_values = F.sum("values").over(Window.partitionBy("pattern"))
        score = F.round(F.col("support") / (n_values + trust.doubt), 9)
        trusted_patterns = (
            support_by_kind.withColumn("score", score)
            .filter(F.col("score") >= trust.min_confidence)
            .select(
                "pattern", "kind", (F.col("score") * trust.decay).alias("confidence")
            )
        )
        inferred = _select_most_confident(
            salted_join(edges, trusted_patterns, ["pattern"], hot=hot_keys["pattern"])
        )
        expanded, n_expanded = materialize_with_count(
            labeled.union(inferred.join(labeled, "value", "left_anti"))
        )
        drop_materialized(labeled)
        if n_expanded == n_labeled:
            drop_materialized(edges)
            return expanded
        labeled, n_labeled = expanded, n_expanded


def _select_most_confident(labels: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return (
        labels.groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )


def _context_patterns() -> Column:
    """Build a mention's context patterns: two tokens before, one on each side, and two after.

    A token is a word or a run of punctuation, so ``tel : <>`` is a valid pattern. Patterns that are
    missing a token or contain no word are dropped.
    """

    def tokenize(context_column: str) -> Column:
        normalized = F.regexp_replace(F.lower(context_column), "[0-9]+", "0")
        compacted = F.regexp_replace(normalized, r"(?<=[^\p{L}0])\s+", "")
        return F.regexp_extract_all(compacted, F.lit(r"[\p{L}0]+|[^\p{L}0\s]+"), 0)

    before = tokenize("before")
    after = tokenize("after")
    placeholder = F.lit("<>")
    tokens = [F.try_element_at(before, F.lit(position)) for position in (-2, -1)]
    tokens += [
        placeholder,
        *(F.try_element_at(after, F.lit(position)) for position in (1, 2)),
    ]
    space = F.lit(" ")
    trigrams = [
        F.concat(a, space, b, space, c)
        for a, b, c in zip(tokens, tokens[1:], tokens[2:])
    ]
    return F.filter(F.array(*trigrams), lambda pattern: pattern.rlike(r"\p{L}"))


def _collect_document_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into the sorted array ``found``.

    Each span includes ``clear_from``, the maximum end offset of the preceding spans.
    """
    kind_order = F.array_position(F.lit([fmt.kind for fmt in FORMATS]), F.col("kind"))
    window = Window.partitionBy(*DOCUMENT_KEYS).orderBy("start", kind_order)
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumns(
        {"order": kind_order, "clear_from": F.coalesce(max_previous_end, F.lit(0))}
    )
    span = F.struct(
        "start", "order", "end", "kind", "confidence", "formatted", "clear_from"
    )
    return spans.groupBy(*DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list(span)).alias("found")
    )


def _redact_text() -> Column:
    """Redact the text, slicing a character array to avoid rescanning the string for each span."""

    def redact(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0)).cast("int")
            return F.array_join(
                F.slice(characters, (start + 1).cast("int"), length), ""
            )

        def redact_through_span(span: Column) -> Column:
            overlaps = span["start"] < span["clear_from"]
            placeholder = F.when(overlaps, "").otherwise(
                F.format_string("[%s]", span["kind"])
            )
            return F.concat(slice_text(span["clear_from"], span["start"]), placeholder)

        trailing_text = slice_text(F.array_max("found.end"), F.size(characters))
        return F.concat(
            F.array_join(F.transform("found", redact_through_span), ""), trailing_text
        )

    return bind(F.split(field("text"), ""), redact)
