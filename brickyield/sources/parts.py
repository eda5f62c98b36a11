"""Immutable, versioned Parquet folders (parts) that are read together as one table."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brickyield.sources.files import Folder
from brickyield.sources.tables import empty_table

COMPACTION_INTERVAL = 16


@dataclass(frozen=True)
class PartStore:
    """Append-only store of Parquet parts under one path, with tiered compaction.

    Attributes:
        bucket_by: Bucketing columns shared by all parts, so that joins and aggregations on them
            do not shuffle the stored rows. The bucket count is fixed to the number of shuffle
            partitions when the first part is written.
        merge_every: Number of parts to compact into one. Compacted parts are in turn compacted
            at the same interval, so both the folders opened per read and the rewrites per row
            grow logarithmically. The original parts are retained.
    """

    spark: SparkSession
    path: str
    schema: StructType
    bucket_by: Sequence[str] = ()
    merge_every: int = COMPACTION_INTERVAL

    def added(self) -> dict[int, str]:
        """Return the path of each original part keyed by version, in ascending order."""
        return self._folder("changes").commits()

    def add(
        self,
        df: DataFrame,
        version: int,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> str:
        """Append a new part and return its path. `merge_fn` is applied during compaction."""
        part_path = self._folder("changes").commit(version, partial(self.write, df))
        num_parts = len(self.added())
        if (num_to_compact := self._span(num_parts)) > 1:
            recent_df = self.scan(self.folders(skipped=num_parts - num_to_compact))
            compacted_df = merge_fn(recent_df) if merge_fn else recent_df
            self._folder("merged").commit(version, partial(self.write, compacted_df))
        return part_path

    def folders(self, as_of: int | None = None, skipped: int = 0) -> list[str]:
        """Return the fewest paths covering parts up to `as_of`, excluding the first `skipped`."""
        original_paths = self.added()
        compacted_paths = self._folder("merged").commits()
        versions = [
            version for version in original_paths if as_of is None or version <= as_of
        ]
        paths, num_remaining = [], len(versions)
        while num_remaining > skipped:
            version = versions[num_remaining - 1]
            paths.append(compacted_paths.get(version, original_paths[version]))
            num_remaining -= (
                self._span(num_remaining) if version in compacted_paths else 1
            )
        return paths

    def write(self, df: DataFrame, output_path: str) -> None:
        """Write rows to a new folder in the store, using the bucketing shared by all parts."""
        if not self.bucket_by:
            df.write.parquet(output_path)
            return
        num_buckets = self._bucket_count()
        columns = list(self.bucket_by)
        writer = (
            df.repartition(num_buckets, *columns)
            .write.bucketBy(num_buckets, columns)
            .sortBy(columns)
        )
        with _temporary_table_name(df.sparkSession) as name:
            writer.saveAsTable(
                name, "parquet", path=Folder(self.spark, output_path).absolute()
            )

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given folders in the store as one DataFrame."""
        if not paths:
            return empty_table(self.spark, self.schema)
        if not self.bucket_by:
            return self.spark.read.schema(self.schema).parquet(*paths)
        schema_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in self.schema
        )
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) {self.storage_clause(paths)}"
            )
            return self.spark.table(name)

    def storage_clause(self, paths: Sequence[str]) -> str:
        """Build the format, bucketing and location clauses of a CREATE TABLE over these paths."""
        relative_paths = ",".join(path.removeprefix(f"{self.path}/") for path in paths)
        location = paths[0] if len(paths) == 1 else f"{self.path}/{{{relative_paths}}}"
        bucket_clause = ""
        if self.bucket_by:
            columns = ", ".join(self.bucket_by)
            bucket_clause = (
                f"CLUSTERED BY ({columns}) INTO {self._bucket_count()} BUCKETS"
            )
        return f"USING parquet {bucket_clause} {location_clause(self.spark, location)}"

    def _span(self, num_parts: int) -> int:
        """Return how many of the latest parts to compact when the store holds `num_parts`."""
        span = 1
        while num_parts % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _bucket_count(self) -> int:
        metadata_folder = self._folder("buckets")
        if not metadata_folder.commits():
            metadata_folder.commit(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")), lambda _: None
            )
        return min(metadata_folder.commits())

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")


def location_clause(spark: SparkSession, path: str) -> str:
    """Build a LOCATION clause with an absolute path, as relative ones resolve in the warehouse."""
    escaped_path = (
        Folder(spark, path).absolute().replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table when the context exits.

    Spark only supports bucketing through the catalog. Dropping an external table keeps its files.
    """
    name = f"brickyield_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
