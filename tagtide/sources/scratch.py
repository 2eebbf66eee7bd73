"""Materialize intermediate results: large ones in shared storage, small ones as local relations."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagtide-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a unique path under the shared folder."""
    return output or ManagedFolder(spark, shared_folder(spark), "tagtide-output").path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared folder and read it back.

    This truncates the lineage, survives executor loss and, unlike a checkpoint, gives the optimizer
    accurate size statistics. The table is deleted by :func:`drop_materialized` or when the
    application exits.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, shared_folder(spark), "tagtide-step")
    rows.write.parquet(folder.path)
    folder.remove_at_exit()
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute the named aggregates in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete temporary tables created by :func:`materialize`. They must not be read afterwards.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if df in _MATERIALIZED_FOLDERS:
            _MATERIALIZED_FOLDERS.pop(df).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def to_local_relation(rows: DataFrame, max_rows: int) -> DataFrame:
    """Collect a small result once and return it as a local relation that is safe to broadcast."""
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} rows of {', '.join(rows.columns)}"
        )
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame that can be read without launching Spark tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
