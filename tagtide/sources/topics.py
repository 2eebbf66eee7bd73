"""Topics of keyless messages, backed by a Kafka broker or a folder."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.sources.files import Location, ManagedFolder
from tagtide.sources.tables import FILE_STREAM_OPTIONS, stream_table

SERVERS_SETTING = "spark.tagtide.kafka.servers"
TOPIC_SETTING = "spark.tagtide.kafka.topic"
MESSAGES_PER_TASK = 1_000_000
MESSAGES_PER_BATCH = 500_000_000


class Topic(Protocol):
    """Interface for publishing and subscribing to story messages."""

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Append the binary ``value`` column of a micro-batch to the topic."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the binary ``value`` of each message, starting from the earliest."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; replayed batches are resent."""

    servers: str
    name: str

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish the batch without message keys."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.select("value").write.save(format="kafka", mode="append", **options)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read from the earliest offset, or resume from the checkpoint if the query has one."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": MESSAGES_PER_TASK,
            "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
        }
        return spark.readStream.load(format="kafka", **options).select(
            F.col("partition").cast("bigint").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("appended_at"),
            "value",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A single-publisher, folder-backed topic. Batches are committed atomically, exactly once."""

    path: str

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Commit the batch unless a previous attempt already did."""
        commit_batch(messages.select("value"), self.path, batch_id)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the published batches."""
        return stream_batches(spark, self.path, "value BINARY")


def get_broker_topic(spark: SparkSession) -> KafkaTopic | None:
    """Return the Kafka story topic from the session config, or ``None`` if no broker is set."""
    servers = spark.conf.get(SERVERS_SETTING, None)
    return (
        KafkaTopic(servers, spark.conf.get(TOPIC_SETTING, "stories"))
        if servers
        else None
    )


def get_story_topic(spark: SparkSession, folder: str) -> Topic:
    """Return the Kafka story topic if configured, otherwise a topic stored under ``folder``."""
    return get_broker_topic(spark) or FolderTopic(f"{folder}/topic")


def stream_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the Kafka story topic if configured, otherwise the messages recorded in ``folder``."""
    topic = get_broker_topic(spark)
    return (
        topic.subscribe(spark)
        if topic
        else stream_table(spark, folder, "story_messages")
    )


def commit_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch to a staging folder, then rename it into place unless already committed."""
    staging = ManagedFolder(df.sparkSession, folder, "_draft")
    df.write.parquet(staging.path)
    target = Location(df.sparkSession, f"{folder}/batch-{batch_id:010d}")
    if target.exists():
        staging.remove()
    else:
        staging.move_to(target)


def stream_batches(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream the batches that :func:`commit_batch` writes to ``folder``."""
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
    return reader.parquet(f"{folder}/batch-*")
