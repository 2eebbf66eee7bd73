"""Extraction of identifier-like strings from text, with their offsets and surrounding context."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.reuse import bind
from tagtide.llm.rows import DOCUMENT_KEYS, field

CANDIDATE = "candidate"
MIN_CANDIDATE_CHARS = 6
CONTEXT_CHARS = 64


class IdentifierFormat(NamedTuple):
    """An identifier type, defined by a regex ``pattern`` and a ``valid`` predicate on matches."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        term = digit.cast("int") * (index % 2 + 1)
        return F.when(term > 9, term - 9).otherwise(term)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


# The lookbehinds and possessive quantifiers do not affect the matches. They ensure linear time
# and constant stack usage on very long runs of letters or digits.
FORMATS = (
    IdentifierFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    IdentifierFormat(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    IdentifierFormat("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    IdentifierFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)

# Candidate identifiers: tokens containing a digit, "@" or "_", or space-separated digit groups.
_TOKEN = r"[\p{L}0-9_@./+-]"
_CANDIDATE = IdentifierFormat(
    CANDIDATE,
    rf"(?<!{_TOKEN})[\p{{L}}./+-]*+[0-9_@](?:{_TOKEN}++|(?<=[0-9]) (?=[0-9]))*+",
    lambda value: F.length(value) >= MIN_CANDIDATE_CHARS,
)


def find_mentions(wrapped_df: DataFrame) -> DataFrame:
    """Extract ``(id, version, kind, value, start, end, before, after)`` from wrapped documents.

    Each format yields its leftmost non-overlapping matches, excluding invalid ones. Other
    identifier-like tokens that overlap none of these get the kind ``candidate``. Offsets are in
    code points and ``end`` is exclusive. ``before`` and ``after`` hold the surrounding context.
    """
    formats = (*FORMATS, _CANDIDATE)
    text = field("text")
    kind = F.col("kind")
    matches = F.concat(*(_extract_matches(text, fmt) for fmt in formats))
    matches_df = (
        wrapped_df.filter(text.rlike("[0-9_@]"))
        .select(*DOCUMENT_KEYS, F.inline(matches))
        .distinct()
    )

    # Spark does not return per-match offsets, so use a running sum of gap and match lengths.
    window = Window.partitionBy(*DOCUMENT_KEYS, kind).orderBy("number")
    start = F.sum(F.col("gap") + F.length("value")).over(window) - F.length("value")
    value = F.when(kind == CANDIDATE, F.rtrim("value", F.lit("./+-"))).otherwise(
        F.col("value")
    )
    is_valid = F.coalesce(
        *(F.when(kind == fmt.kind, fmt.valid(F.col("value"))) for fmt in formats)
    )
    spans_df = (
        matches_df.repartition(*DOCUMENT_KEYS)
        .withColumns({"start": start, "value": value})
        .filter(is_valid)
        .withColumn("end", F.col("start") + F.length("value"))
    )

    # Sort each candidate after all known-format matches that start before it ends.
    sort_key = F.when(kind == CANDIDATE, F.col("end") - 1).otherwise(F.col("start"))
    window = Window.partitionBy(*DOCUMENT_KEYS).orderBy(sort_key)
    max_match_end = F.max(F.when(kind != CANDIDATE, F.col("end")).otherwise(0)).over(
        window
    )
    return (
        spans_df.withColumn("taken_to", max_match_end)
        .filter((kind != CANDIDATE) | (F.col("taken_to") <= F.col("start")))
        .select(*DOCUMENT_KEYS, "kind", "value", "start", "end", "before", "after")
    )


def _extract_matches(text: Column, fmt: IdentifierFormat) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(fmt.kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, fmt.pattern))
        return bind(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps))

    return bind(F.regexp_extract_all(text, F.lit(fmt.pattern), 0), add_context)
