"""An LSM-style index of line hashes, stored as sorted runs and updated in batches of documents.

A run is an immutable, bucketed Parquet table sorted by hash. Each new batch is filtered with a
sort-merge anti-join against the existing runs, which need no shuffle, and the remaining entries
become a level-0 run. When a level reaches ``fan_in`` runs, they are compacted into one run at the
next level. The number of runs is therefore logarithmic, and each entry is rewritten once per level.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.session import parallelism
from tagtide.sources.files import Location, ManagedFolder

# ``batch`` is the first batch containing the line; ``keeper`` is the largest id in that batch
# whose document contains it.
_ENTRY_SCHEMA = "hash BINARY, documents BIGINT, keeper BIGINT, batch BIGINT"


class IndexRun(NamedTuple):
    """A sorted run covering batches ``first`` through ``last``, stored in the folder ``name``."""

    first: int
    last: int
    level: int
    buckets: int
    name: str


class LineIndex:
    """Tracks lines found in at least ``min_documents`` documents and which document retains each.

    Runs are persisted in ``folder``, so a later application can append to the index using the same
    ``min_documents``. A run becomes visible only once fully written, so a failed write has no
    effect. Compaction deletes only runs written by this instance; other superseded runs are
    ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int,
        fan_in: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fan_in < 2:
            raise ValueError("Compaction needs a fan_in of at least 2")
        self._spark = spark
        self._folder = Location(spark, folder)
        self._frequent = F.col("documents") >= min_documents
        self._fan_in = fan_in
        existing_bucket_counts = [run.buckets for run in self.runs()]
        self._buckets = buckets or max(
            existing_bucket_counts, default=parallelism(spark)
        )
        self._written: dict[str, ManagedFolder] = {}

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        names = [path.split("/")[0] for path in self._folder.find("run-*/_SUCCESS")]
        committed_runs = [
            IndexRun(*map(int, name.split("-")[1:5]), name) for name in names
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add the ``(id, hash)`` rows of new documents. Batch ids increase from 0; any id at or
        below the last committed one is ignored, so replaying a batch is idempotent.
        """
        runs = self.runs()
        if runs and batch_id <= runs[-1].last:
            return
        entries = lines.groupBy("hash").agg(
            F.count_distinct("id").alias("documents"),
            F.max("id").alias("keeper"),
            F.lit(batch_id).cast("long").alias("batch"),
        )
        entries = entries.repartition(self._buckets, "hash")
        for run in runs:
            # Once a line is frequent, its ``keeper`` is fixed and further counts have no effect.
            frequent_df = self._read(run).filter(self._frequent)
            entries = entries.join(frequent_df.hint("merge"), "hash", "left_anti")
        self._write(entries, batch_id, batch_id, level=0)
        self._compact()

    def frequent_lines(self) -> DataFrame:
        """Return ``(hash, keeper)`` for frequent lines. Evaluate it before the next :meth:`add`."""
        return self._merged(self.runs()).filter(self._frequent).select("hash", "keeper")

    def _compact(self) -> None:
        while True:
            latest_runs = self.runs()[-self._fan_in :]
            if (
                len(latest_runs) < self._fan_in
                or latest_runs[0].level != latest_runs[-1].level
            ):
                return
            merged_df = self._merged(latest_runs)
            self._write(
                merged_df,
                latest_runs[0].first,
                latest_runs[-1].last,
                latest_runs[0].level + 1,
            )
            for run in latest_runs:
                if run.name in self._written:
                    self._written.pop(run.name).remove()

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        if not runs:
            return self._spark.range(0).to(StructType.fromDDL(_ENTRY_SCHEMA))
        # This filter removes no rows. Without it, Spark 4.1 unions the raw scans batch by batch,
        # which loses their bucketing, but still aggregates as if the bucketing were preserved.
        run_dfs = [self._read(run).filter(F.col("documents") > 0) for run in runs]
        entries = reduce(DataFrame.union, run_dfs)
        return entries.groupBy("hash").agg(
            F.sum("documents").alias("documents"),
            F.min_by("keeper", "batch").alias("keeper"),
            F.min("batch").alias("batch"),
        )

    def _write(
        self, entries: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> None:
        prefix = f"run-{first_batch}-{last_batch}-{level}-{self._buckets}"
        folder = ManagedFolder(self._spark, self._folder.absolute(), prefix)
        writer = entries.write.bucketBy(self._buckets, "hash").sortBy("hash")
        with self._external_table() as table:
            writer.saveAsTable(table, format="parquet", path=folder.path)
        self._written[folder.path.rpartition("/")[2]] = folder

    def _read(self, run: IndexRun) -> DataFrame:
        path = f"{self._folder.absolute()}/{run.name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._external_table() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (hash) "
                f"SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION '{path}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit.

        Spark tracks bucketing only in the catalog. Dropping the table leaves its files intact.
        """
        table = f"tagtide_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
