"""Drain topics in bounded increments while tracking consumer lag."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from brickyield.operators.sets import sum_metrics, union_all
from brickyield.registry import query
from brickyield.schemas import INT, LONG, MESSAGE, STRING, build_schema
from brickyield.session import run_concurrently
from brickyield.sources.brokers import Broker, FolderBroker, Subscription
from brickyield.sources.scratch import create_scratch_folder
from brickyield.sources.tables import read_table
from brickyield.sources.topics import FEED_TOPIC_NAMES, LOG_ORDER
from brickyield.streaming.runner import StreamJob

log = logging.getLogger(__name__)

DEFAULT_LIMIT = 1000

_BACKFILL_INCREMENTS = 5
_PROGRESS_SCHEMA = build_schema(
    increment_no=INT,
    topic=STRING,
    msg_partition=INT,
    n_read=LONG,
    last_offset=LONG,
    n_unread=LONG,
)


class DrainingConsumer:
    """Stores every message of the subscribed topics, valid or not, at most `limit` at a time.

    Attributes:
        messages: The consumed messages, with one table version per increment.
        progress: For each increment and each partition seen so far, the number of messages
            read, the highest offset read, and the remaining lag.
    """

    def __init__(self, job: StreamJob, limit: int = DEFAULT_LIMIT) -> None:
        self.job = replace(job, limit=limit)
        self.messages = job.table("messages", MESSAGE)
        self.progress = job.table("progress", _PROGRESS_SCHEMA)

    def run(self, broker: Broker, subscription: Subscription) -> dict[str, int]:
        """Consume the backlog and return the cumulative message count per subscribed topic."""
        pending_batches: dict[int, DataFrame] = {}

        def record_backlog(batch_df: DataFrame, first_increment_id: int) -> None:
            pending_batches[first_increment_id] = batch_df

        def process_increment(increment: DataFrame, increment_id: int) -> None:
            positions = self._positions(
                increment, pending_batches.pop(increment_id, None), increment_id
            )
            run_concurrently(
                increment.sparkSession,
                lambda: self.messages.commit(increment, increment_id),
                lambda: self.progress.commit(positions, increment_id),
            )

        # Measuring lag requires the full backlog, so apply the limit in the job, not the source.
        stream = broker.subscribe(replace(subscription, limit=None))
        self.job.for_each_increment(
            stream, process_increment, LOG_ORDER, on_arrival=record_backlog
        )
        return self._consumed(subscription.topics or FEED_TOPIC_NAMES)

    def _positions(
        self, increment: DataFrame, batch_df: DataFrame | None, increment_id: int
    ) -> DataFrame:
        """Compute per-partition progress from the previous progress, new messages and reads."""
        read_metrics = {
            "n_read": lit(1),
            "last_offset": col("msg_offset"),
            "n_unread": lit(-1),
        }
        deltas = [increment.withColumns(read_metrics)]
        if batch_df is not None:
            deltas.append(batch_df.withColumn("n_unread", lit(1)))
        if increment_id:
            deltas.append(self.progress.changes(increment_id - 1).drop("n_read"))
        positions = (
            union_all(deltas)
            .groupBy("topic", "msg_partition")
            .agg(
                count("n_read").alias("n_read"),
                F.max("last_offset").alias("last_offset"),
                F.sum("n_unread").alias("n_unread"),
            )
        )
        return positions.withColumn("increment_no", lit(increment_id + 1))

    def _consumed(self, topics: Sequence[str]) -> dict[str, int]:
        metrics = {name: when(col("topic") == name, col("n_read")) for name in topics}
        counts = sum_metrics(self.progress.read(), **metrics)
        log.info("Consumed messages: %s", counts)
        return counts


@query
def stream_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the three feed topics and return the per-partition lag after each increment."""
    archive = read_table(spark, data_dir, "topic_messages")
    backlog = archive.filter(col("topic").isin(*FEED_TOPIC_NAMES))
    broker = FolderBroker(spark, create_scratch_folder(spark, "topics"))
    broker.publish(backlog)
    limit = max(DEFAULT_LIMIT, -(-backlog.count() // _BACKFILL_INCREMENTS))
    consumer = DrainingConsumer(StreamJob.in_scratch(spark), limit)
    consumer.run(broker, Subscription(FEED_TOPIC_NAMES))
    return consumer.progress.read()
