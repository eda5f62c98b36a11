"""Readers and helpers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from brickyield.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its predefined schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def read_file_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files under a path, reading all new files on each trigger."""
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def writer_count(df: DataFrame) -> int:
    """Return the number of write tasks: one per core, or more if there are many input files."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(len(df._jdf.inputFiles()), shuffle_partitions),
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row processing."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
