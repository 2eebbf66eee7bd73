import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.llm import jobs, quantile_sketch
from tagtide.llm.quality import (
    fit_thresholds,
    apply_quality_rules,
    add_text_stats,
    sketch_signals,
)
from tagtide.sources.scratch import create_local_df
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tests.support import load, collect_sorted_tuples

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def run_quality_checks(docs_df, **options):
    stats_df = add_text_stats(docs_df)
    return apply_quality_rules(
        stats_df, fit_thresholds(sketch_signals(stats_df), **options)
    )


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_starts = [
        start
        for starts in trigram_starts.values()
        if len(starts) > 1
        for start in starts
    ]
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len({pos for start in repeated_starts for pos in range(start, start + 3)}),
    ]


def test_text_stats_for_edge_cases(spark):
    cases = {
        None: [0, 0, 0, 0, 0],
        "": [0, 0, 0, 0, 0],
        " \n\n \n \n": [0, 0, 0, 0, 0],
        "é\xa0🙂\x0b<b>\x1c&": [2, 8, 3, 0, 0],
        "a b\na b\na b \nA b": [8, 8, 0, 1, 6],
        "x a b c y a b c": [8, 8, 0, 0, 6],
        "no no no": [3, 6, 0, 0, 0],
        "no\n" * 100_000: [100_000, 200_000, 0, 99_999, 100_000],
    }
    stats = add_text_stats(make_documents_df(spark, list(cases))).collect()
    assert {row.text: [row[name] for name in COUNT_COLUMNS] for row in stats} == cases


def test_base_rules_at_threshold_boundaries(spark, any_size):
    at_repeat_limit = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    over_repeat_limit = (
        f"{generate_text(1, 25)} {generate_text(2, 49)} {generate_text(1, 25)}"
    )
    rows = [
        (1, generate_text(3, 49)),
        (2, generate_text(3, 50)),
        (3, at_repeat_limit),
        (4, over_repeat_limit),
    ]
    rows += [(None, None), rows[1]]
    result_df = run_quality_checks(
        with_passthrough_columns(make_documents_df(spark, rows)).withColumn(
            "kept", F.lit("old")
        )
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "base_failed", "kept")) == [
        (None, True, False),
        (1, True, False),
        *[(2, False, True)] * 2,
        (3, False, True),
        (4, True, False),
    ]
    assert preserves_passthrough_columns(result_df)


def test_thresholds_are_fitted_per_language_and_source(spark, any_size):
    def make_symbol_text(seed):
        return generate_text(seed, 80).replace(" ", " $", 30)

    def make_long_word_text(seed):
        return re.sub(r"(\S+) (\S+)", r"\1\2", generate_text(seed, 160))

    rows = [(n, generate_text(n, 80), "en", "news") for n in range(150)]
    rows += [(n, make_symbol_text(n), "en", "forum") for n in range(150, 180)]
    rows += [(n, make_long_word_text(n), "de", "news") for n in range(180, 210)]
    expected_failures = {
        (900, make_symbol_text(900), "en", "news"): ["symbols"],
        (901, make_long_word_text(901), "en", "news"): ["word_length"],
        (902, generate_text(902, 80), "de", "news"): ["word_length"],
        (903, generate_text(903, 80).upper(), "en", "forum"): ["capitals"],
        # These groups are too small to fit their own thresholds.
        (904, make_long_word_text(904), "de", "rare"): [],
        (905, make_long_word_text(905), None, None): ["word_length"],
    }
    rows_by_id = collect_by_id(
        run_quality_checks(
            make_documents_df(spark, [*rows, *expected_failures]), min_documents=20
        )
    )
    assert all(rows_by_id[row[0]].kept for row in rows)
    assert {
        row: rows_by_id[row[0]].failed_rules for row in expected_failures
    } == expected_failures


def test_merged_sketches_estimate_global_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(500))
    rows = [(n % 3, value) for n, value in enumerate([*values, None])]
    values_df = create_local_df(spark, rows, "part INT, value DOUBLE")
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(values_df, ["part"], F.col("value")), []
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        quantile_sketch.build_sketches(values_df, [], F.col("value"))
    )
    estimated = quantile_sketch.estimate_quantiles(
        merged_df, [], low=0.1, middle=0.5, high=0.99, top=1
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99, 1], method="inverted_cdf")
    assert list(estimated) == pytest.approx([3500, *exact], rel=0.0101)


def test_job_matches_reference_counts_and_held_out_labels(spark, medium):
    rows_by_id = collect_by_id(jobs.quality_verdicts(spark, medium))
    for document in load(medium, "documents"):
        row = rows_by_id[document["doc_id"]]
        assert [row[name] for name in COUNT_COLUMNS] == reference_counts(
            document["text"]
        )
    labels = [
        row
        for row in load(medium, "labels")
        if not rows_by_id[row["doc_id"]].base_failed
    ]
    assert (
        np.mean([rows_by_id[row["doc_id"]].kept == row["quality"] for row in labels])
        > 0.99
    )
