"""Replay a stored table to a streaming job in ordered chunks, for backfills."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from brickyield.operators.slices import split_by_range
from brickyield.sources.brokers import FolderBroker, Subscription
from brickyield.sources.files import Folder
from brickyield.sources.scratch import create_scratch_folder
from brickyield.sources.tables import read_file_stream
from brickyield.streaming.runner import StreamJob


def replay(df: DataFrame, order_col: str) -> tuple[DataFrame, StreamJob]:
    """Return a file stream and a new job that replays `df` into it by numeric column range."""
    spark = df.sparkSession
    source_folder = Folder(spark, create_scratch_folder(spark, "replay"))
    chunks = split_by_range(df, order_col)
    deliveries = [
        partial(source_folder.add_subfolder, chunk.write.parquet) for chunk in chunks
    ]
    return read_file_stream(spark, source_folder.path, df.schema), StreamJob.in_scratch(
        spark, deliveries
    )


def replay_topics(
    archive: DataFrame, topics: Sequence[str] | None = None
) -> tuple[DataFrame, StreamJob]:
    """Return a stream of the given archived topics (default: all) and a job that replays them."""
    broker, job = create_replay_broker(archive, topics)
    return broker.subscribe(Subscription(topics)), job


def create_replay_broker(
    archive: DataFrame, topics: Sequence[str] | None = None
) -> tuple[FolderBroker, StreamJob]:
    """Create an empty broker and a job that replays the archive into it in offset order."""
    spark = archive.sparkSession
    broker = FolderBroker(spark, create_scratch_folder(spark, "topics"))
    messages = archive if topics is None else archive.filter(col("topic").isin(*topics))
    deliveries = [
        partial(broker.append, chunk)
        for chunk in split_by_range(messages, "msg_offset")
    ]
    return broker, StreamJob.in_scratch(spark, deliveries)
