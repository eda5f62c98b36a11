"""Ingestion monitoring for topics, batch files, listing fields and arrival delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import StructField

from brickyield.functions.times import (
    HOUR_SECONDS,
    day_of,
    seconds_between,
    strict_time,
)
from brickyield.operators.json_records import decode_json
from brickyield.operators.sets import union_all
from brickyield.registry import query
from brickyield.schemas import LISTING, STRING, build_schema
from brickyield.sources.batch_folders import (
    ENRICHED,
    LISTINGS,
    RATES,
    RISKS,
    archived_lines,
)
from brickyield.sources.tables import read_table
from brickyield.sources.topics import FEED_TOPIC_NAMES

SUBSCRIBED_TOPICS = (*FEED_TOPIC_NAMES, "alerts")

_DIGEST_FROM_LENGTH = 64


def topic_volumes(
    messages: DataFrame, topics: Sequence[str] = SUBSCRIBED_TOPICS
) -> DataFrame:
    """Compute message counts and sizes for the given topics, with zeros for empty topics."""
    volumes = (
        messages.filter(col("topic").isin(*topics))
        .groupBy("topic")
        .agg(
            count("*").alias("n_messages"),
            count_if(col("msg_key").isNull()).alias("n_unkeyed"),
            F.sum(octet_length("msg_value")).alias("value_bytes"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    topic_names = messages.sparkSession.tvf.explode(lit(list(topics))).toDF("topic")
    return topic_names.join(volumes, "topic", "left").fillna(0)


def partition_stats(messages: DataFrame) -> DataFrame:
    """Compute message count, distinct key count and skew metrics per topic partition."""
    key_counts = messages.groupBy("topic", "msg_partition", "msg_key").count()
    max_key_count = F.max(when(col("msg_key").isNotNull(), col("count")))
    partitions = key_counts.groupBy("topic", "msg_partition").agg(
        F.sum("count").alias("n_messages"),
        count("msg_key").alias("n_keys"),
        (max_key_count / F.sum("count")).alias("busiest_key_share"),
    )
    topic_total = F.sum("n_messages").over(Window.partitionBy("topic"))
    return partitions.withColumn("share_of_topic", col("n_messages") / topic_total)


def line_counts(archive: DataFrame) -> DataFrame:
    """Count valid records, blank lines and malformed lines per batch and feed."""
    lines = union_all(
        archived_lines(archive, feed).withColumn("feed", lit(feed))
        for feed in (LISTINGS, RISKS, RATES, ENRICHED)
    )
    is_record = col("is_record")
    is_blank = ~col("line_text").rlike(r"\S")
    return (
        decode_json(lines, col("line_text"), build_schema())
        .groupBy("batch_id", "feed")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_record).alias("n_records"),
            count_if(is_blank).alias("n_blank"),
            count_if(~is_record & ~is_blank).alias("n_malformed"),
        )
    )


def field_profile(listings: DataFrame) -> DataFrame:
    """Compute null, distinct and blank counts and maximum length per listing field and day."""
    field_structs = array(*(_field_profile_struct(field) for field in LISTING))
    unpivoted = listings.select(
        day_of(col("run_ts")).alias("run_date"), inline(field_structs)
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    row_count = col("count")
    is_null = col("value").isNull()
    return value_counts.groupBy("run_date", "field_name").agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(row_count * is_null.cast("int")).alias("n_null"),
        count("value").alias("n_distinct"),
        F.sum(row_count * col("is_blank").cast("int")).alias("n_blank"),
        F.max("length").alias("max_length"),
    )


def _field_profile_struct(field: StructField) -> Column:
    """Build the profiling struct for one field.

    Long strings are replaced by the SHA-256 digest of the full value to reduce shuffle size.
    """
    value = col(field.name)
    if field.dataType == STRING:
        length = F.length(value)
        is_blank = trim(value).eqNullSafe("")
        digest = unhex(sha2(value, 256))
        value_key = when(length >= _DIGEST_FROM_LENGTH, digest).otherwise(
            value.cast("binary")
        )
    else:
        length = lit(None).cast("int")
        is_blank = lit(None).cast("boolean")
        # Adding zero normalizes -0.0 to 0.0 so they count as one distinct value.
        value_key = (value + 0).cast("string").cast("binary")
    return struct(
        lit(field.name).alias("field_name"),
        value_key.alias("value"),
        length.alias("length"),
        is_blank.alias("is_blank"),
    )


def arrival_delays(
    listings: DataFrame, on_time_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Summarize the delay between posting and ingestion of listings, per day."""
    run_time = col("run_ts")
    delays = listings.select(
        day_of(run_time).alias("run_date"),
        seconds_between(strict_time(col("timestamp")), run_time).alias("delay"),
    )
    delay = col("delay")
    late_delay = when(delay > on_time_seconds, delay)
    return delays.groupBy("run_date").agg(
        count_if(delay.isNull()).alias("n_unreadable"),
        count_if(delay < 0).alias("n_future"),
        count_if(delay.between(0, on_time_seconds)).alias("n_on_time"),
        count(late_delay).alias("n_late"),
        avg(late_delay).alias("mean_late_seconds"),
        F.max(late_delay).alias("max_late_seconds"),
    )


@query
def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volumes per subscribed topic, with zeros for empty topics."""
    return topic_volumes(read_table(spark, data_dir, "topic_messages"))


@query
def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's partition skew from keying messages by commune."""
    return partition_stats(read_table(spark, data_dir, "topic_messages"))


@query
def batch_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and the skipped blank or malformed lines in each archived feed."""
    return line_counts(read_table(spark, data_dir, "batch_lines"))


@query
def listing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each listing field's daily completeness and cardinality to detect upstream issues."""
    return field_profile(read_table(spark, data_dir, "listings"))


@query
def listing_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily listing arrival delays and counts of unparseable posting timestamps."""
    return arrival_delays(read_table(spark, data_dir, "listings"))
