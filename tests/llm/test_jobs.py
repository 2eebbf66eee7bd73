import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagtide.cli import run_job_cli
from tagtide.llm import jobs, sql
from tagtide.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    preserves_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tests.support import assert_same_rows, load, collect_dicts

NON_DOCUMENT_JOBS = (jobs.url_verdicts, jobs.embedding_neighbors)


@pytest.fixture(scope="module")
def empty_corpus(small, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents.parquet", "pages.parquet", "embeddings.parquet"):
        pq.write_table(pq.read_table(f"{small}/{name}").slice(0, 0), corpus_dir / name)
    return str(corpus_dir)


@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "job", [job for job in jobs.JOBS if job not in NON_DOCUMENT_JOBS]
)
def test_jobs_handle_invalid_utf8(spark, tmp_path, job):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    text = F.lit(generate_text(1, 60, sentence=10).encode() + b" \xff\xc3 1@a.b").cast(
        "string"
    )
    docs_df = make_documents_df(spark, ["", ""]).withColumn("text", text)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert len(job(spark, str(tmp_path)).collect()) == 2


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (jobs.shared_lines, sql.SHARED_LINES),
    ],
    ids=["near_duplicate_groups", "shared_lines"],
)
def test_exact_jobs_match_reference_sql(spark, medium, job, statement):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{medium}/documents.parquet"))
        expected = pa.table(connection.sql(statement)).to_pylist()
    assert_same_rows(collect_dicts(job(spark, medium)), expected)


def test_each_stage_processes_previous_stage_output(spark):
    footer = generate_text("footer", 60)
    rows = [
        (n, f"{generate_text(n, 100)}\n{footer}", "en", "web" if n < 80 else None)
        for n in range(100)
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, generate_text(102, 90).replace(" ", " | "), "en", "web"),
    ]
    rows += [
        (103, footer, "en", "web"),
        (104, f"{replace_words(generate_text(5, 100), 1, 1)}\n{footer}"),
    ]
    rows += [(105, f"{generate_text(105, 3000)}\n{footer}", None, None)] * 2
    docs_df = with_passthrough_columns(make_documents_df(spark, rows)).withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "kept": F.lit("mine"),
            "epoch": F.lit("mine"),
        }
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, "")
        assert result_df.dtypes == docs_df.dtypes and preserves_passthrough_columns(
            result_df
        )
        docs_df = materialize(result_df)
        stage_outputs[name] = docs_df.orderBy("doc_id").collect()

    ids = {
        name: [row.doc_id for row in output_rows]
        for name, output_rows in stage_outputs.items()
    }
    assert ids["quality_rules"] == [*range(100), 103, 104, 105, 105]
    assert ids["line_dedup"] == [*range(100), 104, 105, 105]
    assert ids["near_dedup"] == [*range(100), 105]
    assert [
        row.doc_id for row in stage_outputs["near_dedup"] if footer in row.text
    ] == [105]
    assert all(
        row.n_chars == len(row.text) and row.kept == row.epoch
        for row in stage_outputs["mixing"]
    )
    assert 45 < sum(doc_id < 80 for doc_id in ids["mixing"]) < 64
    pieces = corpus_pipeline.pack(spark, docs_df, "").collect()
    assert {piece.doc_id for piece in pieces} == set(ids["mixing"])


def test_pipeline_packs_complete_high_quality_documents(spark, medium):
    pieces = corpus_pipeline.run(spark, medium).collect()
    tokens_by_doc = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert sum(len(piece.ids) for piece in pieces) == 4 * sum(tokens_by_doc.values())
    assert len(tokens_by_doc) > 0.4 * len(load(medium, "documents"))
    assert not any(
        row["doc_id"] in tokens_by_doc
        for row in load(medium, "labels")
        if not row["quality"]
    )


def test_job_runs_from_cli(spark, small, tmp_path):
    argv = ["document_shards", "--input", small, "--save", str(tmp_path / "shards")]
    run_job_cli(jobs.JOBS, "tagtide.llm", "", argv)
    assert pq.read_table(tmp_path / "shards").num_rows == len(load(small, "documents"))
