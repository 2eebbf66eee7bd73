"""Document quality rules with thresholds fitted per language and source.

Signal distributions vary by group: German words are longer than English ones, and a programming
forum is full of symbols. Each signal is therefore sketched per group, and a document fails a rule
if it is an outlier relative to its group's quartiles. Unlike a percentile cutoff, this rejects
nothing in a clean group.

The steps are :func:`add_text_stats`, :func:`sketch_signals`, :func:`fit_thresholds` and
:func:`apply_quality_rules`. None of them shuffles document text as long as the thresholds table is
small enough to broadcast.
"""

from collections import Counter
from collections.abc import Sequence
from string import ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.reuse import with_pushdown_barrier
from tagtide.llm import quantile_sketch
from tagtide.llm.batches import apply_text_udf
from tagtide.llm.rows import field, unwrap_rows, wrap_rows
from tagtide.operators.skew import skip_skew_detection_if_small, salted_join
from tagtide.sources.scratch import (
    materialize,
    materialize_with_count,
    drop_materialized,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_BROADCAST_GROUPS = 50_000
GROUPS = ("lang", "source")


class TextStats(NamedTuple):
    """Statistics for a single text. Words are split on ASCII whitespace."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters among # * $ % & | < >
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words in any word trigram that occurs more than once
    n_lines: int  # non-blank lines
    n_capitals: int  # letters A to Z


class QualitySignal(NamedTuple):
    """A ratio of two counts. ``min_spread`` is a lower bound on its interquartile range."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    low_is_bad: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.6, low_is_bad=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.12),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.1),
)


def add_text_stats(documents: DataFrame) -> DataFrame:
    """Add :class:`TextStats` columns for the full ``text``; all are 0 if it is null or empty."""
    stats_type = pa.struct([(name, pa.int64()) for name in TextStats._fields])
    wrapped = wrap_rows(documents).withColumn(
        "counts",
        with_pushdown_barrier(
            apply_text_udf(_compute_text_stats, stats_type, field("text"))
        ),
    )
    return unwrap_rows(
        wrapped, **{name: F.col("counts")[name] for name in TextStats._fields}
    )


def sketch_signals(
    documents_with_stats: DataFrame,
    groups: Sequence[str] = GROUPS,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Build quantile sketches per ``group`` and ``signal`` from documents passing the base rules.

    Sketches from multiple corpora can be combined with a union.
    """
    signal_values = F.create_map(
        *(expr for s in signals for expr in (F.lit(s.name), _signal_value(s)))
    )
    valid_documents = wrap_rows(documents_with_stats, group=_group_key(groups)).filter(
        ~_fails_base_rules()
    )
    by_signal = valid_documents.select(
        "group", F.explode(signal_values).alias("signal", "value")
    )
    return quantile_sketch.build_sketches(
        by_signal, ["group", "signal"], F.col("value")
    )


def fit_thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Return ``limits`` per ``group``: a map from each signal to its ``low`` and ``high`` bounds.

    The bounds are ``iqr_multiplier`` interquartile ranges beyond the quartiles. A group with fewer
    than ``min_documents`` falls back to its parent's merged sketch: its language, then the corpus.
    """
    sketches, n_rows = materialize_with_count(sketches)
    group, keys = F.col("group"), ["scope", "signal"]
    prefix_lengths = F.sequence(F.lit(0), F.size(group))
    scope = F.explode(
        F.transform(prefix_lengths, lambda length: F.slice(group, 1, length))
    )
    merged = quantile_sketch.merge_sketches(sketches.withColumn("scope", scope), keys)
    quartiles = quantile_sketch.estimate_quantiles(merged, keys, lower=0.25, upper=0.75)

    min_spreads = F.create_map(
        *(F.lit(item) for s in signals for item in (s.name, s.min_spread))
    )
    margin = iqr_multiplier * F.greatest(
        F.col("upper") - F.col("lower"), min_spreads[F.col("signal")]
    )
    low = F.col("lower") - margin
    high = F.col("upper") + margin
    bounds = F.struct(low.alias("low"), high.alias("high"))
    scope_limits = (
        quartiles.filter((F.col("count") >= min_documents) | (F.size("scope") == 0))
        .groupBy("scope")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", bounds))).alias(
                "limits"
            )
        )
    )
    group_scopes = sketches.select(group).distinct().withColumn("scope", scope)
    candidate_limits = salted_join(
        group_scopes, scope_limits, ["scope"], hot=skip_skew_detection_if_small(n_rows)
    )
    most_specific_limits = F.max_by("limits", F.size("scope")).alias("limits")
    thresholds = materialize(candidate_limits.groupBy(group).agg(most_specific_limits))
    drop_materialized(sketches)
    return thresholds


def apply_quality_rules(
    documents_with_stats: DataFrame,
    thresholds: DataFrame,
    groups: Sequence[str] = GROUPS,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``failed_rules`` (the signals outside their thresholds).

    The base rules apply to every group: at least 50 words, at most half of them repeated. Null and
    empty texts fail them. Thresholds are inclusive. A null language or source forms its own group,
    and groups without thresholds are checked against the base rules only. Duplicate rows are kept.
    """

    def name_if_failed(signal: QualitySignal) -> Column:
        value = _signal_value(signal)
        limits = F.col("limits")[signal.name]
        too_low = (value < limits["low"]) & F.lit(signal.low_is_bad)
        return F.when(too_low | (value > limits["high"]), signal.name)

    wrapped = wrap_rows(documents_with_stats, group=_group_key(groups))
    if thresholds.count() <= MAX_BROADCAST_GROUPS:
        joined = wrapped.join(F.broadcast(thresholds), "group", "left")
    else:
        joined = salted_join(wrapped, thresholds, ["group"], "left")
    failed_rules = F.array_compact(F.array(*map(name_if_failed, signals)))
    passes_all_rules = ~_fails_base_rules() & (F.size(failed_rules) == 0)
    return unwrap_rows(
        joined,
        base_failed=_fails_base_rules(),
        kept=passes_all_rules,
        failed_rules=failed_rules,
    )


def _group_key(groups: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("string") for name in groups)).cast(
        "ARRAY<STRING>"
    )


def _signal_value(signal: QualitySignal) -> Column:
    return F.try_divide(field(signal.numerator), field(signal.denominator))


def _fails_base_rules() -> Column:
    n_words = field("n_words")
    return (n_words < MIN_WORDS) | (
        100 * field("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _compute_text_stats(text: bytes) -> TextStats:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = set()
    if len(trigram_counts) < len(trigrams):
        starts = [
            start
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
        ]
        repeated_positions = {start + offset for start in starts for offset in range(3)}
    return TextStats(
        n_words=len(words),
        word_chars=len(b"".join(words).decode(errors="replace")),
        n_symbols=len(text) - len(text.translate(None, b"#*$%&|<>")),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=len(repeated_positions),
        n_lines=len(lines),
        n_capitals=len(text) - len(text.translate(None, ascii_uppercase.encode())),
    )
