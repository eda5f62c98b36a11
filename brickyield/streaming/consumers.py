"""Consumers that write each message exactly once, with decoding or dead-letter routing."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when

from brickyield import schemas
from brickyield.operators.json_records import decode_json
from brickyield.registry import query
from brickyield.sources import topics
from brickyield.sources.brokers import Broker, Subscription
from brickyield.sources.tables import read_table
from brickyield.streaming.replay import replay_topics, create_replay_broker
from brickyield.streaming.runner import StreamJob

_BACKFILL_INCREMENTS = 5
_CONSUMED_SCHEMA = schemas.build_schema(
    schemas.build_schema(
        msg_partition=schemas.INT, msg_offset=schemas.LONG, msg_key=schemas.STRING
    ),
    schemas.LISTING,
)


def consume_listings(
    broker: Broker, subscription: Subscription, job: StreamJob
) -> DataFrame:
    """Decode the consumer group's unread listings and return all listings consumed so far.

    Each group has its own checkpoint and output under the job's folder.
    """
    job = replace(
        job, folder=f"{job.folder}/{subscription.group}", limit=subscription.limit
    )
    listings_table = job.table("listings", _CONSUMED_SCHEMA)

    def process_increment(increment: DataFrame, increment_id: int) -> None:
        listings = topics.LISTINGS.decode(increment)
        listings_table.commit(
            listings.withColumn("msg_key", topics.decode_utf8(col("msg_key"))),
            increment_id,
        )

    job.for_each_increment(
        broker.subscribe(subscription), process_increment, topics.LOG_ORDER
    )
    return listings_table.read()


def with_dead_letter_reason(messages: DataFrame) -> DataFrame:
    """Add a `reason` column naming the first failed validation, or null for a valid message."""
    required_fields = [
        (topic, name) for topic in topics.FEED_TOPICS for name in topic.required
    ]
    required_schema = schemas.build_schema(
        **{name: topic.schema[name].dataType for topic, name in required_fields}
    )
    value = col("msg_value")
    reason = (
        when(~col("topic").isin(*topics.FEED_TOPIC_NAMES), "unknown_topic")
        .when(value.isNull() | (octet_length(value) == 0), "no_value")
        .when(topics.decode_utf8(value).isNull(), "not_utf8")
        .when(~col("is_record"), "not_object")
    )
    for topic, name in required_fields:
        reason = reason.when(
            (col("topic") == topic.name) & col(name).isNull(), "missing_field"
        )
    decoded = decode_json(messages, topics.decode_utf8(value), required_schema)
    return decoded.select(*messages.columns, reason.alias("reason"))


def route_dead_letters(
    messages: DataFrame, job: StreamJob
) -> tuple[DataFrame, DataFrame]:
    """Route each raw message to the valid or dead-letter output and return both outputs.

    The outputs are two partitions of one sink, so a single commit covers them both.
    """
    route = when(col("reason").isNull(), "passed").otherwise("dead")
    routed = job.append(
        "messages",
        with_dead_letter_reason(messages).withColumn("route", route),
        ["route"],
    )
    valid_messages = routed.filter(col("route") == "passed").select(*messages.columns)
    return valid_messages, routed.filter(col("route") == "dead").drop("route")


@query
def stream_resume_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the listings topic in bounded increments, stopping and resuming as messages arrive."""
    topic = topics.LISTINGS.name
    archive = read_table(spark, data_dir, "topic_messages").filter(
        col("topic") == topic
    )
    broker, job = create_replay_broker(archive)
    limit = archive.count() // _BACKFILL_INCREMENTS + 1
    return consume_listings(broker, Subscription([topic], limit=limit), job)


@query
def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that fail schema validation, with the failure reason."""
    _, dead_letters = route_dead_letters(
        *replay_topics(read_table(spark, data_dir, "topic_messages"))
    )
    return dead_letters.select(*schemas.MESSAGE_POSITION.names, "reason")
