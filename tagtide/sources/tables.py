"""Read input tables from a data folder using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtide.sources.files import Location
from tagtide.sources.published import PublishedTable
from tagtide.sources.schemas import TABLE_SCHEMAS
from tagtide.sources.scratch import create_local_df

# Tags that describe a content type or an audience rather than a technology.
DEFAULT_STOP_TAGS = (
    "webdev",
    "beginners",
    "discuss",
    "tutorial",
    "career",
    "codenewbie",
    "watercooler",
    "showdev",
    "programming",
    "productivity",
    "news",
    "opensource",
    "help",
    "todayilearned",
    "devjournal",
    "writing",
)

# Cap the micro-batch size when processing a backlog, and never skip a file because of its age.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30), "maxFileAge": "36500d"}


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a JSON Lines file or folder. Omitting ``schema`` costs an extra pass to infer it."""
    return spark.read.json(path, schema=schema)


def get_json_snapshot(spark: SparkSession, folder: str, name: str) -> PublishedTable:
    """Return the JSON Lines snapshot of the named table in ``folder``."""
    return PublishedTable(spark, folder, name, TABLE_SCHEMAS[name])


def locate_table(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Return a table's file format and path.

    Tries ``NAME.parquet`` first, then JSON Lines at ``NAME.jsonl`` or ``NAME``.
    """
    for file_format, suffix in (
        ("parquet", ".parquet"),
        ("json", ".jsonl"),
        ("json", ""),
    ):
        path = f"{folder}/{name}{suffix}"
        if Location(spark, path).exists():
            return file_format, path
    raise FileNotFoundError(f"{folder} holds no table named {name}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table. Only ``stop_tags`` is optional, defaulting to ``DEFAULT_STOP_TAGS``."""
    try:
        file_format, path = locate_table(spark, folder, name)
    except FileNotFoundError:
        if name != "stop_tags":
            raise
        return create_local_df(
            spark, [(tag,) for tag in DEFAULT_STOP_TAGS], TABLE_SCHEMAS[name]
        )
    if file_format == "json":
        return read_jsonl(spark, path, TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read each named table with :func:`read_table`."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a file stream, processing each file once as it arrives."""
    file_format, path = locate_table(spark, folder, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    # Use a glob pattern so the path can refer to either a single file or a folder.
    return reader.load(f"{folder}/{{{path.rpartition('/')[2]}}}", file_format)
