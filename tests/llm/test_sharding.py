import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagtide.llm import jobs
from tagtide.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_passthrough_columns,
    with_passthrough_columns,
)
from tests.support import load, collect_sorted_tuples


def make_shards_df(spark, *weight_lists):
    return spark.range(20_000).select(
        *(shard_for_key(F.col("id"), weights) for weights in weight_lists)
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(shard for (shard,) in make_shards_df(spark, [1, 3, 0, 6]).collect())
    assert [sizes[shard] / 20_000 for shard in range(4)] == pytest.approx(
        [0.1, 0.3, 0, 0.6], 0.07
    )


def test_adding_shard_reassigns_only_its_share_of_records(spark):
    reassignments = [
        new
        for old, new in make_shards_df(spark, [1, 2, 1], [1, 2, 1, 1]).collect()
        if old != new
    ]
    assert set(reassignments) == {3}
    assert len(reassignments) == pytest.approx(4000, 0.05)


def test_removing_shard_reassigns_only_its_records(spark):
    assert {
        old
        for old, new in make_shards_df(spark, [1, 1, 1], [1, 0, 1]).collect()
        if old != new
    } == {1}


def test_assignment_is_independent_of_key_width_and_partitioning(spark):
    expected_df = assign_shards(spark.range(500), "id", [1, 1, 2])
    int_keys_df = spark.range(500).select(F.col("id").cast("int")).repartition(3)
    assert collect_sorted_tuples(expected_df) == collect_sorted_tuples(
        assign_shards(int_keys_df, "id", [1, 1, 2])
    )


def test_null_and_duplicate_keys_get_same_shard_and_distinct_slots(spark, any_size):
    docs_df = make_documents_df(
        spark, [(None, "a")] * 30 + [(7, None)] * 20 + [(n, "") for n in range(8, 60)]
    )
    assigned_df = assign_shards(with_passthrough_columns(docs_df), "doc_id", [1] * 4)
    assigned_rows = assigned_df.collect()
    assert len(assigned_rows) == 102
    assert len({(row.doc_id, row.shard) for row in assigned_rows}) == 54
    assert_contiguous_slots(assigned_rows)
    assert preserves_passthrough_columns(assigned_df)


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [1, float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), weights)


def test_write_shards_writes_all_rows_in_slot_order(spark, tmp_path):
    assigned_df = assign_shards(spark.range(300), "id", [1, 1])
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=40)
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns)
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(assigned_df)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert len(slots) <= 40 and slots == sorted(slots)


def test_job_returns_shard_metadata_for_every_document(spark, medium):
    rows_by_id = collect_by_id(jobs.document_shards(spark, medium))
    assert_contiguous_slots(rows_by_id.values())
    assert {row.shard for row in rows_by_id.values()} == set(range(16))
    for document in load(medium, "documents"):
        row, text = rows_by_id.pop(document["doc_id"]), document["text"].encode()
        assert (row["size"], row.text_crc32, row.law) == (
            len(text) + 1,
            zlib.crc32(text),
            "key",
        )
        assert row.grown_shard in (row.shard, 16)
    assert not rows_by_id
