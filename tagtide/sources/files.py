"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A file or folder on a file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._hadoop("Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file. Readers see the previous content until the write completes."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        uri = self._files.getUri()
        conf = self._files.getConf()
        self._hadoop("FileContext").getFileContext(uri, conf).rename(
            temp_path, self._path, options
        )

    def move_to(self, target: "Location") -> None:
        """Move the folder to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")


class ManagedFolder(Location):
    """A uniquely named folder owned by this run. The library never deletes any other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application exits."""
        self._files.deleteOnExit(self._path)
