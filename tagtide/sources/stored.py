"""Versioned output tables that failed or repeated runs cannot corrupt.

Each write goes to a new version folder under the table's path and is committed only once Spark
writes its ``_SUCCESS`` marker. Nothing is overwritten in place, so an interrupted write leaves the
previous data readable, and a job can read from the table it is replacing.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.sources.files import Location, ManagedFolder
from tagtide.sources.ranges import covering_ranges, overlaps_ranges
from tagtide.sources.scratch import create_local_df

BATCHES_PER_MERGE = 8

# Key lookups read entire Parquet pages, so keep the pages small.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class Version(NamedTuple):
    """A committed version folder covering the writes numbered ``first`` through ``last``."""

    first: int
    last: int
    path: str


class VersionedTable:
    """Base class for tables stored as numbered version folders."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root = Location(spark, path)
        self._written: dict[str, ManagedFolder] = {}

    def versions(self) -> list[Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        committed = []
        for marker in self._root.find("v[0-9]*-[0-9]*-*/_SUCCESS"):
            name = marker.split("/")[0]
            first, last, _ = name.removeprefix("v").split("-")
            committed.append(
                Version(int(first), int(last), f"{self._root.path}/{name}")
            )
        active: list[Version] = []
        for version in sorted(committed, key=lambda v: (-v.last, v.first, v.path)):
            if not active or version.last < active[-1].first:
                active.append(version)
        return active[::-1]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def _next_number(self) -> int:
        return max((version.last + 1 for version in self.versions()), default=0)

    def _commit(self, writer: DataFrameWriter, first: int, last: int) -> str:
        folder = ManagedFolder(self.spark, self._root.path, f"v{first:08d}-{last:08d}")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder.path)
        self._written[folder.path] = folder
        return folder.path

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class Snapshot(VersionedTable):
    """A table that is fully replaced on each run."""

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write ``rows`` as the new snapshot and return the row count."""
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        self._commit(
            observed_df.write.partitionBy(*partition_by), 0, self._next_number()
        )
        return observation.get["rows"]

    def location(self) -> str:
        """Return the path of the Parquet folder that holds the current snapshot."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No complete snapshot in {self._root.path}")
        return versions[-1].path

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan([self.location()], self.schema).select(self.schema.names)


class PartitionedTable(VersionedTable):
    """A table with named partitions, such as days, and dynamic partition overwrite semantics."""

    def replace_parts(
        self, rows: DataFrame, partition_col: Column, *subpartition_cols: str
    ) -> None:
        """Replace the partitions present in ``rows``, leaving other partitions' files untouched."""
        version_number = self._next_number()
        partitioned_df = rows.withColumn("part", partition_col).hint(
            "rebalance", "part"
        )
        self._commit(
            partitioned_df.write.partitionBy("part", *subpartition_cols),
            version_number,
            version_number,
        )

    def parts(self, pattern: str = "*") -> dict[str, str]:
        """Map each partition name that matches a glob pattern to its latest committed path."""
        committed_paths = {version.path for version in self.versions()}
        latest_paths = {}
        for relative_path in sorted(self._root.find(f"v*/part={pattern}")):
            version, partition = relative_path.split("/part=")
            if f"{self._root.path}/{version}" in committed_paths:
                latest_paths[partition] = f"{self._root.path}/{relative_path}"
        return latest_paths

    def read(
        self, names: Iterable[str] | None = None, subfolder: str | None = None
    ) -> DataFrame:
        """Read the named partitions (all by default), skipping any that do not exist.

        If ``subfolder`` is given, read only that subpartition of each.
        """
        partitions = self.parts()
        paths = [
            partitions[name]
            for name in (partitions if names is None else names)
            if name in partitions
        ]
        if subfolder:
            existing_paths = {
                f"{self._root.path}/{subpath}"
                for subpath in self._root.find(f"v*/*/{subfolder}")
            }
            paths = sorted(
                existing_paths.intersection(f"{path}/{subfolder}" for path in paths)
            )
        return self._scan(paths, self.schema)


class KeyedTable(VersionedTable):
    """A merge-on-read table for streaming upserts. Each batch writes only its changed rows.

    Reads return the latest row per key. Versions covering the same number of batches are
    periodically compacted, so the version count grows logarithmically with the batch count. Files
    are sorted by key so that lookups can use Parquet statistics to skip irrelevant pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._values = [name for name in self.schema.names if name not in keys]
        self._file_schema = StructType(list(self.schema)).add("batch", "long")

    def apply(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of changes, one row per key, and return the stored batch.

        Idempotent: replaying the latest batch after a restart leaves the table unchanged.
        """
        versions = self.versions()
        if versions and batch_id < versions[-1].last:
            raise RuntimeError(f"{self._root.path} is ahead of the stream's checkpoint")
        if versions and batch_id == versions[-1].last:
            # Force evaluation: a stateful stream commits its state only once the batch is computed.
            changes.write.format("noop").mode("append").save()
            path = versions[-1].path
        else:
            self._merge_folders(versions)
            batch_df = changes.to(self.schema).withColumn(
                "batch", F.lit(batch_id).cast("long")
            )
            sorted_df = batch_df.sortWithinPartitions(*self._keys)
            path = self._commit(
                sorted_df.write.options(**_SMALL_PAGE_OPTIONS), batch_id, batch_id
            )
        return self._scan([path], self.schema)

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        versions = self.versions()
        return self._current(self._changes(versions), versions)

    def matching(self, keys_df: DataFrame, within: Column | None = None) -> DataFrame:
        """Look up the current rows matching ``keys_df``, whose only column must be a key column.

        By default, only pages near the lookup values are read, which requires integer values of the
        leading key column. Otherwise, ``within`` must be a key predicate that narrows the scan.
        """
        (join_key,), versions = keys_df.columns, self.versions()
        if not versions:
            return self.read()
        if within is None:
            within = overlaps_ranges(covering_ranges(keys_df), join_key)
        changes = (
            self._changes(versions).filter(within).join(keys_df, join_key, "left_semi")
        )
        return self._current(changes, versions)

    def _changes(self, versions: Sequence[Version]) -> DataFrame:
        return self._scan([version.path for version in versions], self._file_schema)

    def _current(self, changes: DataFrame, versions: Sequence[Version]) -> DataFrame:
        return (self._combine(changes) if len(versions) > 1 else changes).select(
            self.schema.names
        )

    def _combine(self, changes: DataFrame) -> DataFrame:
        latest_values = [F.max_by(name, "batch").alias(name) for name in self._values]
        return changes.groupBy(*self._keys).agg(
            *latest_values, F.max("batch").alias("batch")
        )

    def _merge_folders(self, versions: Sequence[Version]) -> None:
        if _select_versions_to_compact(versions):
            # Versions superseded by the previous compaction have been unused for several batches.
            for path in set(self._written) - {version.path for version in versions}:
                self._written.pop(path).remove()
        while group := _select_versions_to_compact(versions):
            compacted_df = self._combine(self._changes(group)).orderBy(*self._keys)
            self._commit(
                compacted_df.write.options(**_SMALL_PAGE_OPTIONS),
                group[0].first,
                group[-1].last,
            )
            versions = self.versions()


class CounterTable(KeyedTable):
    """A keyed table that sums one count column across batches. Keys totaling 0 are dropped."""

    def apply(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Apply a batch of count deltas, which may be negative, and return the stored batch."""
        return super().apply(
            changes.filter(~F.col(*self._values).eqNullSafe(0)), batch_id
        )

    def _combine(self, changes: DataFrame) -> DataFrame:
        (count_col,) = self._values
        totals = changes.groupBy(*self._keys).agg(
            F.sum(count_col).alias(count_col), F.max("batch").alias("batch")
        )
        return totals.filter(F.col(count_col) != 0)


def _select_versions_to_compact(versions: Sequence[Version]) -> Sequence[Version]:
    """Return the latest ``BATCHES_PER_MERGE`` versions if they cover equal numbers of batches."""
    group = versions[-BATCHES_PER_MERGE:]
    batch_spans = {version.last - version.first for version in group}
    return group if len(group) == BATCHES_PER_MERGE and len(batch_spans) == 1 else []
