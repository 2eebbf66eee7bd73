"""Helpers for building small test datasets and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tagtide.plans.sql import build_statements
from tagtide.sources.schemas import TABLE_SCHEMAS
from tagtide.sources.scratch import create_local_df

SQL_BY_JOB = build_statements()


def at(seconds):
    """Return the datetime ``seconds`` after midnight UTC on 24 June 2024."""
    return datetime(2024, 6, 24, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def iso_timestamp(seconds):
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%SZ")


def table(spark, name, rows):
    """Create a DataFrame with the named input table's schema, padding short rows with nulls."""
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def make_corpus_df(spark, tag_lists):
    return create_local_df(
        spark, enumerate(tag_lists), "id BIGINT, clean_tags ARRAY<STRING>"
    )


def append_table_file(folder, name, rows):
    """Append a Parquet part file to a table. Rows are tuples in column order, or dicts."""
    path = Path(folder) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(TABLE_SCHEMAS[name].names, row))
        for row in rows
    ]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))
    part_number = len(list(path.glob("part-*")))
    pq.write_table(arrow_table, path / "_landing")
    (path / "_landing").rename(path / f"part-{part_number}.parquet")


def write_tables(folder, **tables):
    """Write every input table to ``folder`` and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder, query):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return pa.table(connection.sql(query))


def get_expected_rows(folder, job):
    return run_sql(folder, SQL_BY_JOB[job]).to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_sort_key)


@contextmanager
def measured_stages(spark):
    """Yield a Counter of records ``read`` and ``shuffled`` by the block's tasks, filled on exit."""

    def drain_listener_bus():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()

    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    drain_listener_bus()
    start_offset = log_path.stat().st_size
    totals = Counter()
    yield totals
    drain_listener_bus()
    with log_path.open("rb") as events:
        events.seek(start_offset)
        for event in events:
            if event.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                if metrics := json.loads(event).get("Task Metrics"):
                    totals["read"] += metrics["Input Metrics"]["Records Read"]
                    shuffle_metrics = metrics["Shuffle Write Metrics"]
                    totals["shuffled"] += shuffle_metrics["Shuffle Records Written"]


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(sorted(rows, key=_sort_key) for rows in (actual, expected))
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float):
        value = round(value, 6)
    return (0, 0) if value is None else (1, value)
