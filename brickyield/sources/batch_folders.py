"""Read and write the JSON Lines batch folders exchanged between pipeline steps.

Batches are written as `batch_id=<id>/feed=<feed>/part-*.json`, so that a large feed can span
multiple files. Readers also support the flat layout used by single-machine collectors
(`batch_<id>/` with `listings.json`, `georisks.json`, `rates.json` and `enriched/*.json`) and an
archive table with one row per line of those files.

Every reader returns one row per line: `batch_id`, `position` (read order) and `line_text`.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from brickyield.operators.json_records import decode_valid_records
from brickyield.operators.sets import union_all
from brickyield.session import at_most
from brickyield.sources.files import Folder
from brickyield.sources.tables import writer_count

LISTINGS = "listings"
RISKS = "georisks"
RATES = "rates"
ENRICHED = "enriched"
FAILED = "failed"

DEFAULT_BATCH_ID = "19700101_000000"
FILE_POSITION = ("batch_id", "feed", "position", "share")

_FLAT_FILE_NAMES = {
    LISTINGS: r"listings\.json",
    RISKS: r"georisks\.json",
    RATES: r"rates\.json",
    ENRICHED: r"enriched/[^/]*\.json",
    FAILED: r"failed\.json",
}
_FILE_LISTING_PARALLELISM_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_BATCH_FOLDER_PATTERN = r"/batch_(?:id=)?([0-9]{8}_[0-9]{6}[^/]*)/"


@dataclass(frozen=True)
class BatchFolders:
    """Reader and writer for the batch folders under a root path."""

    spark: SparkSession
    root: str

    def path(self, feed: str, batch_id: str = "*") -> str:
        """Return a feed's path in one batch, or a glob matching it in all batches."""
        return f"{self.root}/batch_id={batch_id}/feed={feed}"

    def read(self, *feeds: str, batch_id: str = "") -> list[DataFrame]:
        """Read each feed's lines from one batch or all batches, listing the files only once."""
        folder = Folder(
            self.spark, f"{self.root}/batch_*{batch_id}" if batch_id else self.root
        )
        text_df = _read_text_files(self.spark, folder.matches())
        return [_to_line_rows(text_df.filter(_is_feed_file(feed))) for feed in feeds]

    def write(
        self, feeds: Mapping[str, DataFrame], batches_df: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions of the given feeds, leaving other feeds and batches untouched.

        Args:
            feeds: DataFrames by feed name, each with `batch_id` and `position` columns. They are
                scanned more than once, so materialize any that are expensive to compute.
            batches_df: The `batch_id`s in which a feed with no records must read back as empty.
                By default, nothing is written for an empty feed.
        """
        records_df = union_all(
            df.withColumn("feed", lit(name)) for name, df in feeds.items()
        )
        empty_feeds_df = None
        if batches_df is not None:
            expected_df = batches_df.select(
                "batch_id", explode(lit(list(feeds))).alias("feed")
            )
            empty_feeds_df = expected_df.subtract(
                records_df.select("batch_id", "feed").distinct()
            )
        self.write_records(records_df, empty_feeds_df)

    def write_records(self, df: DataFrame, empty_feeds_df: DataFrame | None) -> None:
        """Like `write`, but take records with a `feed` column and precomputed empty feeds.

        Records are scanned only once if they have a `share` column: a value in [0, 1) that is
        uniformly distributed and non-decreasing by position within each batch and feed.
        """
        is_first_write = self._is_empty()
        _partitioned_writer(_partition_by_file_position(df), is_first_write).json(
            self.root, ignoreNullFields=True
        )
        if empty_feeds_df is not None:
            partitioned_df = empty_feeds_df.repartition(writer_count(df), "batch_id")
            _partitioned_writer(
                partitioned_df.withColumn("line_text", lit("")), is_first_write
            ).text(self.root)

    def restore(self, archive_df: DataFrame, *feeds: str) -> None:
        """Write the given feeds' archived lines back to files, including malformed lines."""
        lines_df = union_all(
            archived_lines(archive_df, feed).withColumn("feed", lit(feed))
            for feed in feeds
        )
        _partitioned_writer(
            _partition_by_file_position(lines_df), self._is_empty()
        ).text(self.root)

    def _is_empty(self) -> bool:
        return not Folder(self.spark, f"{self.root}/*").exists()


def read_lines(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Read lines from a file, folder or glob; with `whole_files`, return one row per file.

    The batch ID is parsed from each file's path and falls back to `DEFAULT_BATCH_ID` outside
    batch folders. A literal path must exist, whereas a glob may match nothing.
    """
    paths = Folder(spark, path).matches() if "*" in path else [path]
    return _to_line_rows(_read_text_files(spark, paths, whole_files))


def get_batch_ids(*line_dfs: DataFrame) -> DataFrame:
    """Return the distinct `batch_id`s of the DataFrames' input files, including empty files."""
    paths_df = union_all(map(_input_paths, line_dfs))
    return paths_df.select(_batch_id_from_path(col("value"))).distinct()


def archived_lines(archive_df: DataFrame, feed: str) -> DataFrame:
    """Return a feed's lines from an archive table, excluding temporary and checksum files."""
    feed_df = archive_df.filter(
        col("file_name").rlike(rf"\A{_FLAT_FILE_NAMES[feed]}\z")
    )
    return feed_df.select("batch_id", col("line_id").alias("position"), "line_text")


def line_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON lines with a fixed schema, skipping blank and malformed lines."""
    return decode_valid_records(lines_df, col("line_text"), schema).drop("line_text")


def _read_text_files(
    spark: SparkSession, paths: list[str], whole_files: bool = False
) -> DataFrame:
    # Cap file listing parallelism, or Spark launches one listing task per batch folder.
    with at_most(
        spark, _FILE_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    ):
        return spark.read.text(
            paths, wholetext=whole_files, lineSep="\n", recursiveFileLookup=True
        )


def _input_paths(rows: DataFrame) -> DataFrame:
    """Return a scan's input paths, including empty files, without moving them out of the JVM."""
    spark = rows.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )


def _batch_id_from_path(path: Column) -> Column:
    parsed_id = nullif(regexp_extract(path, _BATCH_FOLDER_PATTERN, 1), lit(""))
    return coalesce(parsed_id, lit(DEFAULT_BATCH_ID)).alias("batch_id")


def _is_feed_file(feed: str) -> Column:
    pattern = rf"{_BATCH_FOLDER_PATTERN}(feed={feed}/[^/]+|{_FLAT_FILE_NAMES[feed]})\z"
    return col("_metadata.file_path").rlike(pattern)


def _to_line_rows(text_df: DataFrame) -> DataFrame:
    position = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
    )
    return text_df.select(
        _batch_id_from_path(col("_metadata.file_path")),
        position.alias("position"),
        col("value").alias("line_text"),
    )


def _partition_by_file_position(rows: DataFrame) -> DataFrame:
    """Range-partition and sort rows so small feeds get one file and large ones span many tasks."""
    sort_cols = FILE_POSITION[:-1]
    num_partitions = writer_count(rows)
    if "share" in rows.columns:
        partition_id = least(
            (col("share") * num_partitions).cast("int"), lit(num_partitions - 1)
        )
        partitioned_df = rows.repartitionById(num_partitions, partition_id)
    else:
        partitioned_df = rows.repartitionByRange(num_partitions, *sort_cols)
    return partitioned_df.sortWithinPartitions(*sort_cols).drop("position", "share")


def _partitioned_writer(rows: DataFrame, is_first_write: bool) -> DataFrameWriter:
    writer = rows.write.partitionBy("batch_id", "feed")
    if is_first_write:
        # Nothing to replace, so append to avoid the per-partition renames of a dynamic overwrite.
        return writer.mode("append")
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
