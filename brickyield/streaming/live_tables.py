"""Tables updated incrementally from a stream.

No watermark is used: late records always count toward their event-time hour or day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from brickyield.functions.hazards import risk_columns_with_defaults
from brickyield.functions.listing import fingerprint
from brickyield.functions.times import hour_start
from brickyield.operators.sets import build_period_filter
from brickyield.registry import query
from brickyield.schemas import HAZARDS, LISTING, TABLES
from brickyield.selections import valid_listings
from brickyield.sources import topics
from brickyield.sources.tables import read_table
from brickyield.streaming.replay import replay, replay_topics
from brickyield.streaming.runner import StreamJob
from brickyield.warehouse.trends import (
    TREND_KEY,
    daily_trends,
    merge_trends,
    trend_rows,
)


def maintain_hourly_counts(messages: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain the hourly count and mean price of valid listings, with one state row per hour."""
    listings = valid_listings(topics.LISTINGS.decode(messages, "surface", "price"))
    hourly_stats = listings.groupBy(hour_start(col("sent_at")).alias("hour_start")).agg(
        count("*").alias("nb_annonces"), avg("price").alias("prix_moyen")
    )
    return job.keep_current("hourly_counts", hourly_stats, ["hour_start"])


def maintain_latest_risks(messages: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain each commune's risks from its latest message, with one state row per commune."""
    records = topics.RISKS.decode(messages).dropna(subset="code_insee")
    communes = records.groupBy("code_insee").agg(
        F.max(struct(*topics.MESSAGE_ORDER, *HAZARDS.names)).alias("last"),
        count("*").alias("n_messages"),
    )
    latest_risks = communes.select(
        "code_insee",
        *(f"last.{name}" for name in HAZARDS.names),
        col("last.msg_offset").alias("last_offset"),
        "n_messages",
    )
    return job.keep_current(
        "risks", latest_risks.withColumns(risk_columns_with_defaults()), ["code_insee"]
    )


def maintain_market_trends(listings: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain the market-trend table, deduplicating redelivered records by fingerprint.

    Fingerprints never expire, so they are stored in a table rather than in executor state.
    Duplicates share a date, so only fingerprints for the dates in the increment are read.
    """
    records = trend_rows(listings).select(
        "seq", fingerprint(*LISTING.names).alias("fingerprint"), *TREND_KEY, "prix_m2"
    )
    dedup_table = job.table(
        "counted_records", records.drop("seq").schema, cluster_by=["date_jour"]
    )
    trends_table = job.table(
        "agg_market_trends", TABLES["agg_market_trends"], TREND_KEY
    )

    def process_increment(increment: DataFrame, increment_id: int) -> None:
        date_filter = build_period_filter(increment, "date_jour")
        seen_records = dedup_table.read(as_of=increment_id - 1, where=date_filter)
        incoming_records = increment.drop("seq").distinct()
        dedup_table.commit(
            incoming_records.join(seen_records, "fingerprint", "left_anti"),
            increment_id,
        )

        new_trends = daily_trends(dedup_table.changes(increment_id))
        existing_trends = trends_table.read(
            as_of=increment_id - 1, where=date_filter, keys_of=new_trends
        )
        trends_table.commit(
            merge_trends(existing_trends.unionByName(new_trends)), increment_id
        )

    job.for_each_increment(records, process_increment, ["seq"])
    return trends_table.read()


@query
def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly listing count and mean price from the listings topic."""
    archive = read_table(spark, data_dir, "topic_messages")
    return maintain_hourly_counts(*replay_topics(archive, [topics.LISTINGS.name]))


@query
def stream_latest_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest risks for each commune from the risks topic."""
    archive = read_table(spark, data_dir, "topic_messages")
    return maintain_latest_risks(*replay_topics(archive, [topics.RISKS.name]))


@query
def stream_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market-trend table from the listing stream, updating past days with late data."""
    return maintain_market_trends(
        *replay(read_table(spark, data_dir, "listings"), "seq")
    )
