"""Publish feeds to their topics."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    from_json,
    inline,
    json_object_keys,
)

from brickyield.operators.sets import sum_metrics, union_all
from brickyield.plans.feeds import FEED_NAMES, Feeds
from brickyield.registry import query
from brickyield.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from brickyield.session import run_concurrently
from brickyield.sources.brokers import Broker, FolderBroker
from brickyield.sources.scratch import create_scratch_folder
from brickyield.sources.stored import VersionedTable
from brickyield.sources.topics import FEED_TOPIC_NAMES, FEED_TOPICS

log = logging.getLogger(__name__)

_INSPECTION_SCHEMA = build_schema(
    id=STRING,
    price=DOUBLE,
    description=STRING,
    risque_sismique=INT,
    taux_nominal_20ans=DOUBLE,
)


def publish(feeds: Feeds, broker: Broker) -> dict[str, int]:
    """Send every record to its feed's topic and return the number of messages per topic."""
    messages = _encode_feeds(feeds)
    _, counts = run_concurrently(
        messages.sparkSession,
        lambda: broker.publish(messages),
        lambda: sum_metrics(
            messages, **{name: col("topic") == name for name in FEED_TOPIC_NAMES}
        ),
    )
    log.info("Published messages: %s", counts)
    return counts


class PublicationLedger:
    """Broker-independent checkpoint of the last published sequence number per feed and run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(feed=STRING, run_ts=TIMESTAMP_NTZ, published_seq=LONG)
        self._table = VersionedTable(spark, path, schema, ["feed", "run_ts"])

    def publish(self, feeds: Feeds, feed_sizes: DataFrame, broker: Broker) -> None:
        """Publish the records after the last checkpoint. `feed_sizes` comes from `Feeds.sizes`.

        Retrying an interrupted call resends its records; only the folder broker can detect this.
        """
        progress = feed_sizes.join(self._table.read(), ["feed", "run_ts"], "left")
        pending = progress.filter(_is_unpublished("last_seq"))
        if pending.isEmpty():
            return

        def filter_unpublished(df: DataFrame, feed: str) -> DataFrame:
            checkpoints = pending.filter(col("feed") == feed).select(
                "run_ts", "published_seq"
            )
            return df.join(checkpoints, "run_ts").filter(_is_unpublished("seq"))

        broker.publish(
            _encode_feeds(Feeds(*map(filter_unpublished, feeds, FEED_NAMES)))
        )
        self._table.commit(
            pending.withColumn("published_seq", col("last_seq")).coalesce(1)
        )


def _is_unpublished(seq_col: str) -> Column:
    return col("published_seq").isNull() | (col(seq_col) > col("published_seq"))


def _encode_feeds(feeds: Feeds) -> DataFrame:
    return union_all(topic.encode(feed) for topic, feed in zip(FEED_TOPICS, feeds))


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Return published messages as text, with their JSON field count and selected fields."""
    value = col("msg_value").cast("string")
    return messages.select(
        "topic",
        col("msg_key").cast("string").alias("msg_key"),
        value.alias("msg_value"),
        array_size(json_object_keys(value)).alias("n_fields"),
        inline(array(from_json(value, _INSPECTION_SCHEMA))),
    )


@query
def publish_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid listings, risks and rates as keyed JSON messages and read them back."""
    broker = FolderBroker(spark, create_scratch_folder(spark, "topics"))
    publish(Feeds.read(spark, data_dir).validated(), broker)
    return inspect_messages(broker.read())
