"""Scratch storage that is shared by all executors and survives executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from brickyield.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make an empty folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return Folder(spark, _shared_root(spark)).child_until_exit(f"brickyield-{purpose}")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps
    column pruning and accurate size statistics for query planning.
    """
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, "step"))


@contextmanager
def materialized(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on context exit. Do not read it afterwards."""
    root = Folder(df.sparkSession, _shared_root(df.sparkSession))
    with root.temporary_child("brickyield-step") as name:
        yield _write_and_read_back(df, f"{root.path}/{name}", partition_by)


def materialize_as_literal(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame into a local relation for reuse in downstream plans.

    Intended for summaries with a few rows per run, whose size is bounded by the run schedule.
    Unlike a scratch table, this writes no files.
    """
    spark, jdf = df.sparkSession, df._jdf
    local_jdf = spark._jsparkSession.createDataFrame(jdf.collectAsList(), jdf.schema())
    return DataFrame(local_jdf, spark)


def _write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(f"{path}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")


def _shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a folder in the session's warehouse."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return root or f"{spark.conf.get('spark.sql.warehouse.dir')}/brickyield-scratch"
