import random

import pytest
from pyspark.sql import functions as F

from tagtide.llm.line_dedup import dedup_lines, drop_frequent_lines, hash_lines
from tagtide.llm.line_index import LineIndex
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tests.support import collect_sorted_tuples

NOTICE = "Élan " + "x" * 35


def test_line_length_frequency_and_normalization_edge_cases(spark, any_size):
    short, rare = "é" * 39, "r" * 40
    rows = [
        (1, f"{NOTICE}\n{short}\n{rare}\n{rare}\n"),
        (2, f" \t{NOTICE.upper()}\x0b\r\n{short}\n{rare}"),
        (3, f"{short}\n{rare}\n{NOTICE}\n\n{NOTICE}"),
        (None, NOTICE),
        (8, f"{NOTICE}\n{short}\n{rare}\n{NOTICE}"),
        (9, f"{NOTICE.lower()}\n{short}\n\xa0{NOTICE}"),
        *[(10, None), (11, "")],
    ]
    result_df = dedup_lines(with_passthrough_columns(make_documents_df(spark, rows)))
    assert collect_sorted_tuples(
        result_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == [
        (None, "", 1, 1),
        (1, f"{short}\n{rare}\n{rare}\n", 5, 1),
        (2, f"{short}\n{rare}", 3, 1),
        (3, f"{short}\n{rare}\n", 5, 2),
        (*rows[4], 4, 0),
        (*rows[5], 3, 0),
        *[(10, None, 1, 0), (11, "", 1, 0)],
    ]
    assert preserves_passthrough_columns(result_df)


def test_duplicate_rows_count_as_one_document(spark):
    docs_df = make_documents_df(spark, [(n % 4, NOTICE) for n in range(12)])
    assert [row.n_dropped for row in dedup_lines(docs_df).collect()] == [0] * 12


def test_removes_all_shared_lines_from_long_document(spark):
    rows = [(-(2**63) + 1, f"{NOTICE}\nmine\n" * 50_000), (2**63 - 1, NOTICE)]
    long_doc, canonical_doc = (
        dedup_lines(make_documents_df(spark, rows), min_documents=2)
        .orderBy("doc_id")
        .collect()
    )
    assert (long_doc.text, long_doc.n_dropped, canonical_doc.text) == (
        "mine\n" * 50_000,
        50_000,
        NOTICE,
    )


@pytest.mark.parametrize("batches", [1, 10])
def test_dedup_matches_reference_for_any_batch_count(spark, batches):
    rng = random.Random(0)
    line_pool = [generate_text(n, 12) for n in range(60)]
    docs = [rng.choices(line_pool, k=rng.randint(1, 5)) for _ in range(100)]
    ids_by_line = {
        line: [n for n, doc in enumerate(docs) if line in doc] for line in line_pool
    }
    expected = [
        (
            n,
            "\n".join(
                line
                for line in doc
                if len(ids_by_line[line]) < 5 or ids_by_line[line][-1] == n
            ),
        )
        for n, doc in enumerate(docs)
    ]
    result_df = dedup_lines(
        make_documents_df(spark, map("\n".join, docs)), batches=batches
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "text")) == expected


def test_index_deduplicates_incrementally_and_can_be_reopened(spark, tmp_path):
    def open_index():
        return LineIndex(
            spark, str(tmp_path / "it's an index"), min_documents=1, fan_in=2
        )

    index, tables_before, levels = open_index(), spark.catalog.listTables(), []
    for batch in range(5):
        index = open_index() if batch == 3 else index
        crawl_df = make_documents_df(
            spark, [(batch, f"{NOTICE}\n{generate_text(batch, 12)}")]
        )
        lines_df = hash_lines(crawl_df)
        index.add(lines_df, batch)
        index.add(lines_df, batch)
        cleaned = collect_by_id(drop_frequent_lines(crawl_df, lines_df, index))[
            batch
        ].text
        assert cleaned == f"{NOTICE}\n" * (batch == 0) + generate_text(batch, 12)
        levels.append([run.level for run in index.runs()])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    stored_df = spark.read.parquet(
        *(f"{tmp_path}/it's an index/{run.name}" for run in index.runs())
    )
    assert stored_df.agg(F.count("*"), F.sum("documents")).first() == (6, 6)
    # The reopened index must not delete the two runs left by the previous instance.
    assert len(list(tmp_path.glob("*/run-*"))) == 4
    assert spark.catalog.listTables() == tables_before


def test_runs_are_merged_without_a_shuffle(spark, tmp_path, capsys):
    index = LineIndex(spark, str(tmp_path), min_documents=2)
    assert index.frequent_lines().collect() == []
    for batch in range(2):
        index.add(hash_lines(make_documents_df(spark, [(batch, NOTICE)])), batch)
    assert [row.keeper for row in index.frequent_lines().collect()] == [0]
    index.frequent_lines().explain()
    assert "Exchange" not in capsys.readouterr().out
