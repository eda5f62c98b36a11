"""Land the three feed topics as batch folders for the enrichment step."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from brickyield.functions.times import batch_id_of
from brickyield.operators.picks import last_per_key
from brickyield.operators.sets import union_all
from brickyield.registry import query
from brickyield.schemas import HAZARDS, MESSAGE_POSITION, build_schema
from brickyield.sources import topics
from brickyield.sources.batch_folders import (
    LISTINGS,
    RATES,
    RISKS,
    BatchFolders,
    line_records,
)
from brickyield.sources.tables import read_table
from brickyield.streaming.replay import replay_topics
from brickyield.streaming.runner import StreamJob

log = logging.getLogger(__name__)

_TOPIC_BY_FEED = {LISTINGS: topics.LISTINGS, RISKS: topics.RISKS, RATES: topics.RATES}


def land(messages: DataFrame, job: StreamJob) -> BatchFolders:
    """Write each increment of the topics as one batch under `<folder>/batches`."""
    folders = BatchFolders(job.spark, f"{job.folder}/batches")

    def process_increment(records: DataFrame, increment_id: int) -> None:
        for topic, (path, count) in write_landing(
            records, folders, increment_id
        ).items():
            log.info("Landed %d messages of %s in %s", count, topic, path)

    job.for_each_increment(
        topics.decode_feeds(messages), process_increment, topics.LOG_ORDER
    )
    return folders


def write_landing(
    records: DataFrame, folders: BatchFolders, increment_id: int
) -> dict[str, tuple[str, int]]:
    """Write all listings, all risks and the latest rate; return each topic's path and count.

    The batch ID combines the latest message timestamp and the increment ID, so a retry
    overwrites the same batch. Topics without records are skipped.
    """
    batch_prefix = batch_id_of(F.max("sent_at")).alias("latest")
    topic_stats = (
        records.groupBy("topic").agg(F.count("*").alias("n"), batch_prefix).collect()
    )
    if not topic_stats:
        return {}
    batch_id = f"{max(row.latest for row in topic_stats)}_{increment_id:06d}"
    batch_records = records.withColumns(
        {"batch_id": lit(batch_id), "position": struct(*topics.MESSAGE_ORDER)}
    )
    feeds = {
        feed: batch_records.filter(col("topic") == topic.name).select(
            "batch_id", "position", *MESSAGE_POSITION.names, *topic.schema.names
        )
        for feed, topic in _TOPIC_BY_FEED.items()
    }
    folders.write({**feeds, RATES: _latest_message_per_topic(feeds[RATES])})
    paths = {
        topic.name: folders.path(feed, batch_id)
        for feed, topic in _TOPIC_BY_FEED.items()
    }
    return {row.topic: (paths[row.topic], row.n) for row in topic_stats}


def read_landed_records(folders: BatchFolders) -> DataFrame:
    """Read all landed listings and risks, plus the latest landed rate."""
    listings, risks, rates = (
        line_records(lines, build_schema(MESSAGE_POSITION, topic.schema)).drop(
            "position"
        )
        for lines, topic in zip(folders.read(*_TOPIC_BY_FEED), _TOPIC_BY_FEED.values())
    )
    return union_all([listings, risks, _latest_message_per_topic(rates)])


def _latest_message_per_topic(records: DataFrame) -> DataFrame:
    return last_per_key(records, ["topic"], topics.MESSAGE_ORDER)


@query
def land_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three topics as JSON batch files and read the landed records back."""
    archive = read_table(spark, data_dir, "topic_messages")
    records = read_landed_records(
        land(*replay_topics(archive, topics.FEED_TOPIC_NAMES))
    )
    fields = (
        "id",
        "code_insee",
        "ville",
        "price",
        *HAZARDS.names,
        "taux_nominal_20ans",
    )
    return records.select(*MESSAGE_POSITION.names, *fields)
