"""Message brokers backed by Kafka or by a shared folder.

Both accept and return `schemas.MESSAGE` rows, so jobs are independent of the implementation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, when

from brickyield.functions.times import utc_wall_time
from brickyield.operators.joins import filter_new_rows
from brickyield.schemas import MESSAGE, MESSAGE_POSITION
from brickyield.sources.files import ADDED_SUBFOLDERS, Folder
from brickyield.sources.tables import read_file_stream
from brickyield.sources.topics import RATES

# Producer defaults: wait for acks from all replicas and retry three times with a 500 ms backoff.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.retry.backoff.ms": "500",
}


@dataclass(frozen=True)
class Subscription:
    """Consumer subscription settings.

    Attributes:
        topics: Topic names, or None for all topics.
        group: Consumer group under which progress is saved. A new group has no saved progress.
        start: Starting offset for a new group: at the earliest message or after the latest.
        limit: Maximum messages per micro-batch; the rest are deferred. Kafka applies it on fetch.
            The folder broker returns all new messages, which the consuming job splits by offset.
    """

    topics: Sequence[str] | None = None
    group: str = "default"
    start: Literal["earliest", "latest"] = "earliest"
    limit: int | None = None

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )


class Broker(Protocol):
    """Interface for publishing messages and subscribing to topics."""

    def publish(self, messages_df: DataFrame) -> object:
        """Publish messages to their topics."""

    def subscribe(self, subscription: Subscription) -> DataFrame:
        """Return a streaming DataFrame of messages."""


@dataclass(frozen=True)
class FolderBroker:
    """Broker that stores topics as Parquet files. Messages are ordered by offset, not by file."""

    spark: SparkSession
    root: str

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages whose offsets are not already stored, making retries idempotent.

        Only the incoming offset ranges are checked; predicate pushdown skips the rest of the log.
        """
        if Folder(self.spark, self._topic_folders()).exists():
            existing_df = self.read().filter(_offset_range_filter(messages_df))
            messages_df = filter_new_rows(
                messages_df, existing_df, MESSAGE_POSITION.names
            )
        self.append(messages_df)

    def append(self, messages_df: DataFrame) -> None:
        """Atomically append messages that are known to be new."""
        folder_name = regexp_replace("topic", r"[^A-Za-z0-9._-]", "_").alias("name")
        writer = messages_df.select(*MESSAGE.names, folder_name).write.partitionBy(
            "name"
        )
        Folder(self.spark, self.root).add_subfolder(writer.parquet)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        Folder(self.spark, self.root).create()
        return self.spark.read.schema(MESSAGE).parquet(
            self.root, recursiveFileLookup=True
        )

    def subscribe(self, subscription: Subscription) -> DataFrame:
        """Return a streaming DataFrame of messages from the subscribed topics."""
        topics = subscription.topics
        stream_df = read_file_stream(self.spark, self._topic_folders(topics), MESSAGE)
        if topics is not None:
            stream_df = stream_df.filter(col("topic").isin(*topics))
        if subscription.start == "earliest":
            return stream_df
        start_offsets_df = self._joined_at(subscription.group)
        joined_df = stream_df.join(start_offsets_df, ["topic", "msg_partition"], "left")
        is_after_start = col("joined_at").isNull() | (
            col("msg_offset") > col("joined_at")
        )
        return joined_df.filter(is_after_start).drop("joined_at")

    def _topic_folders(self, topics: Sequence[str] | None = None) -> str:
        return f"{self.root}/{ADDED_SUBFOLDERS}/name={{{','.join(topics or ['*'])}}}"

    def _joined_at(self, group: str) -> DataFrame:
        """Return each partition's latest offset as of the group's first subscription."""
        group_folder = Folder(self.spark, f"{self.root}/_groups/{group}")
        if not group_folder.commits():
            by_partition = self.read().groupBy("topic", "msg_partition")
            group_folder.commit(
                0,
                by_partition.agg(F.max("msg_offset").alias("joined_at")).write.parquet,
            )
        return self.spark.read.parquet(group_folder.commits()[0])


@dataclass(frozen=True)
class KafkaBroker:
    """Broker backed by a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    Kafka assigns its own partitions and offsets, and task retries may produce duplicates.
    Consumer offsets are stored in Spark checkpoints, not in Kafka.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages in offset order per key and wait for acks from all replicas."""
        to_kafka_rows(messages_df).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {**_PRODUCER_OPTIONS, **self._connection()}

    def subscribe(self, subscription: Subscription) -> DataFrame:
        """Return a streaming DataFrame of messages from the subscribed topics."""
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(subscription)
        )
        return from_kafka_rows(reader.load())

    def source_options(self, subscription: Subscription) -> dict[str, str]:
        """Return the Kafka source options for a subscription."""
        options = {
            "startingOffsets": subscription.start,
            "groupIdPrefix": subscription.group,
        }
        if subscription.topics is None:
            options["subscribePattern"] = ".*"
        else:
            options["subscribe"] = ",".join(subscription.topics)
        if subscription.limit:
            options["maxOffsetsPerTrigger"] = str(subscription.limit)
        return {**options, **self._connection()}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema.

    Kafka only guarantees ordering per producer, so each topic and key is sent by a single task.
    The same applies to the rates topic, which gets one message per run. Other unkeyed messages
    are distributed across all tasks.
    """
    needs_ordering = col("msg_key").isNotNull() | (col("topic") == RATES.name)
    salt = when(~needs_ordering, col("msg_offset"))
    sorted_df = messages_df.repartition("topic", "msg_key", salt).sortWithinPartitions(
        "msg_offset"
    )
    return sorted_df.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the `MESSAGE` schema."""
    sent_at = utc_wall_time(col("timestamp"))
    return df.select("topic", "partition", "offset", sent_at, "key", "value").toDF(
        *MESSAGE.names
    )


def _offset_range_filter(messages_df: DataFrame) -> Column:
    offset_ranges_df = messages_df.groupBy("topic").agg(
        F.min("msg_offset"), F.max("msg_offset")
    )
    condition = lit(False)
    for topic, min_offset, max_offset in offset_ranges_df.collect():
        condition |= (col("topic") == topic) & col("msg_offset").between(
            min_offset, max_offset
        )
    return condition
