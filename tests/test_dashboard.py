import json

import pytest

from tagtide import cli, plans
from tagtide.sources.report import read_report, write_report
from tests.brute_force import Corpus, is_converged, load_unit_vectors
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    load,
    collect_dicts,
    collect_sorted_tuples,
)

SAMPLE_REPORT = {
    "trend": [{"tag": "rust", "count": 9}, {"tag": "é", "count": 5}],
    "clusters": [{"tag": "rust", "cluster": 0}],
    "recommend": {"rust": [["wasm", 0.912], ["é", 0.5]], "zig": []},
}


def test_multiline_report_round_trips(spark, tmp_path):
    (tmp_path / "in.json").write_text(json.dumps(SAMPLE_REPORT, indent=2))
    (tmp_path / "out.json").write_text("an earlier report")
    report = read_report(spark, str(tmp_path / "in.json"))
    assert collect_sorted_tuples(report.recommend)[1:] == [
        ("rust", "é", 0.5, 2),
        ("zig", None, None, None),
    ]
    write_report(report, str(tmp_path / "out.json"))
    assert json.loads((tmp_path / "out.json").read_text()) == SAMPLE_REPORT
    write_report(
        report._replace(trend=report.trend.limit(1)), str(tmp_path / "out.json")
    )
    assert collect_sorted_tuples(
        read_report(spark, str(tmp_path / "out.json")).trend
    ) == [("rust", 9, 1)]


def test_missing_report_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no dashboard report"):
        read_report(spark, str(tmp_path / "missing.json"))


def test_read_dashboard_report_returns_three_sections(spark, folder):
    report_df = plans.read_dashboard_report(spark, folder).selectExpr(
        "*", "nullif(position, 0) rank"
    )
    trend_df, clusters_df, recommend_df = (
        report_df.filter(report_df.section == name) for name in SAMPLE_REPORT
    )
    assert_same_rows(
        collect_dicts(trend_df.select("tag", "count", "rank")),
        get_expected_rows(folder, "tag_trend"),
    )
    neighbors_df = recommend_df.select("tag", "neighbor", "similarity", "rank")
    assert_same_rows(
        collect_dicts(neighbors_df), get_expected_rows(folder, "recommend_tags")
    )
    assert is_converged(
        dict(collect_sorted_tuples(clusters_df.select("tag", "cluster"))),
        load_unit_vectors(folder),
    )


def test_exported_report_matches_returned_rows(spark, medium, tmp_path):
    lines = (json.dumps(article) for article in load(medium, "articles"))
    (tmp_path / "articles.jsonl").write_text("\n".join(lines))
    exported_df = plans.export_dashboard_report(spark, str(tmp_path), str(tmp_path))
    rows = collect_dicts(exported_df.orderBy("rank"))
    corpus = Corpus.read(medium)
    report = json.loads((tmp_path / "report.json").read_text())
    clusters = {row["tag"]: row["cluster"] for row in rows}
    assert list(clusters) == corpus.ranking[:100]
    assert corpus.cohesion(clusters) >= 3
    assert report["trend"] == [
        {"tag": t, "count": corpus.counts[t]} for t in corpus.ranking[:30]
    ]
    assert {entry["tag"]: entry["cluster"] for entry in report["clusters"]} == clusters
    assert report["recommend"] == {
        row["tag"]: [list(pair) for pair in zip(row["neighbors"], row["similarities"])]
        for row in rows[:40]
    }
    assert all(
        row["neighbors"] is None and row["similarities"] is None for row in rows[40:]
    )


def test_cli_batch_run_is_idempotent(spark, small, tmp_path, capsys):
    output_dir = tmp_path / "out"
    command = [
        "full_batch_run",
        "--input",
        small,
        "--output",
        str(output_dir),
        "--as-of",
        "2024-07-01",
    ]
    for run in ("first", "second"):
        cli.main([*command, "--save", str(tmp_path / run)])
        manifest = collect_dicts(spark.read.parquet(str(tmp_path / run)))
        assert_same_rows(manifest, get_expected_rows(small, "full_batch_run"))
    row_counts = {row["output"]: row["n_rows"] for row in manifest}
    for source in ("articles", "stories", "stars"):
        assert spark.table(f"tagtide_{source}").count() == row_counts[source]
    top_tags_df = spark.read.json(str(output_dir / "top_tags")).select("tag", "cnt")
    assert collect_sorted_tuples(top_tags_df) == collect_sorted_tuples(
        plans.top_tags(spark, str(output_dir))
    )
    report = json.loads((output_dir / "report.json").read_text())
    assert all(
        len(entries) == row_counts[section] for section, entries in report.items()
    )

    tag, recommendations = max(
        report["recommend"].items(), key=lambda entry: len(entry[1])
    )
    cli.main(["look_up", "--report", str(output_dir / "report.json"), "--tag", tag])
    assert recommendations[0][0] in capsys.readouterr().out


def test_strict_batch_run_stops_at_first_failed_stage(spark, awkward, tmp_path):
    with pytest.raises(Exception, match="is no JSON array"):
        plans.full_batch_run(spark, awkward, str(tmp_path), strict=True)
    assert (
        not (tmp_path / "top_tags").exists() and not (tmp_path / "report.json").exists()
    )
    manifest = collect_dicts(plans.full_batch_run(spark, awkward, str(tmp_path)))
    assert_same_rows(manifest, get_expected_rows(awkward, "full_batch_run"))
