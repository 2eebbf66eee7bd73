"""JSON Lines tables published at a stable path, so any tool can read just the current rows."""

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.functions.json_fields import WRITE_NULLS
from tagtide.sources.catalog import refresh_tables_at
from tagtide.sources.files import Location, ManagedFolder

RETIRED_FOLDER = "_retired"

_MARKER = "_TAGTIDE"


class PublishedTable:
    """A table at ``parent/name`` that is fully replaced on each run.

    New data is written to a staging folder and renamed into place, so a failed write changes
    nothing. The previous folder is moved to ``parent/_retired``, which must be cleaned up manually
    because files from earlier runs are never deleted. The swap is not atomic: the path does not
    exist between the two renames.
    """

    def __init__(
        self, spark: SparkSession, parent: str, name: str, schema: StructType
    ) -> None:
        self._spark = spark
        self._parent = parent
        self._name = name
        self._schema = schema
        self._folder = Location(spark, f"{parent}/{name}")
        self._replaced: str | None = None

    def location(self) -> str:
        """Return the table's path, which is stable across replacements."""
        return self._folder.path

    def read(self) -> DataFrame:
        """Read the current rows. Call again after a replacement, as the result becomes stale."""
        return self._spark.read.json(self._folder.path, self._schema)

    def read_replaced(self) -> DataFrame:
        """Read the version that this instance most recently replaced, from ``_retired``."""
        if self._replaced is None:
            raise FileNotFoundError(
                f"No earlier content of {self._folder.path} has been replaced"
            )
        return self._spark.read.json(self._replaced, self._schema)

    def replace(self, df: DataFrame) -> int:
        """Replace the table with ``df`` and return the row count. ``df`` may read from this table.

        Raises ``FileExistsError`` if the target folder is non-empty and is not a published table.
        """
        if self._folder.find("*") and not self._folder.find(_MARKER):
            raise FileExistsError(
                f"{self._folder.path} exists and is no published table"
            )
        staging = ManagedFolder(self._spark, self._parent, f"_draft-{self._name}")
        observation = Observation()
        try:
            observed_df = df.observe(observation, F.count("*").alias("rows"))
            observed_df.write.options(**WRITE_NULLS).json(staging.path)
            Location(self._spark, f"{staging.path}/{_MARKER}").write_text("")
            if self._folder.exists():
                retired_path = (
                    f"{self._parent}/{RETIRED_FOLDER}/{self._name}-{time.time_ns()}"
                )
                self._folder.move_to(Location(self._spark, retired_path))
                self._replaced = retired_path
            staging.move_to(self._folder)
        finally:
            staging.remove()
        refresh_tables_at(self._spark, self._folder.path)
        return observation.get["rows"]
