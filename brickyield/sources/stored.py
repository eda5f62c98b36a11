"""Keyed Parquet tables that remain readable if a write is interrupted.

Both table types assume a single writer and never delete stored data. Writes are atomic: each
goes to a new folder that only becomes visible once its commit marker is created.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from brickyield.operators.joins import filter_new_rows
from brickyield.operators.picks import last_per_key
from brickyield.schemas import LONG, build_schema
from brickyield.sources.files import Folder
from brickyield.sources.parts import COMPACTION_INTERVAL, PartStore


@dataclass(frozen=True)
class ParquetTable:
    """A table that supports inserts and full overwrites.

    Attributes:
        key: Primary key columns, which must be non-null.
        partition_by: Partition columns used for full overwrites.
        defaults: Default values for columns missing from the input. Missing columns without a
            default are null.
        bucket_by: Key columns to bucket by, for large unpartitioned tables. An insert then
            shuffles only the incoming rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    bucket_by: Sequence[str] = ()

    @classmethod
    def holding(
        cls,
        df: DataFrame,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> "ParquetTable":
        """Create or overwrite the table at `path` from a DataFrame."""
        table = cls(df.sparkSession, path, df.schema, key, partition_by)
        table.replace(df)
        return table

    def location(self) -> str:
        """Return the path of the current generation: the latest snapshot and subsequent inserts.

        An empty table is created if none exists.
        """
        folder = Folder(self.spark, self.path)
        generation_paths = list(folder.commits().values())
        if generation_paths:
            return generation_paths[-1]
        return folder.commit(
            0, lambda path: Folder(self.spark, _snapshot_path(path)).create()
        )

    def storage_clause(self) -> str:
        """Build the storage clauses of a CREATE TABLE over the table's current data."""
        parts = self._parts(self.location())
        return parts.storage_clause([_snapshot_path(parts.path), *parts.folders()])

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        parts = self._parts(self.location())
        if not self.partition_by:
            return parts.scan([_snapshot_path(parts.path), *parts.folders()])
        snapshot_df = self.spark.read.schema(self.schema).parquet(
            _snapshot_path(parts.path)
        )
        return self.appended().unionByName(snapshot_df)

    def appended(self) -> DataFrame:
        """Return the rows appended since the last full overwrite."""
        parts = self._parts(self.location())
        return parts.scan(parts.folders())

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new, and return them as stored."""
        parts = self._parts(self.location())
        conformed_df = _conform_to_schema(df, self.schema, self.defaults)
        return self.spark.read.schema(self.schema).parquet(
            parts.add(conformed_df, len(parts.added()))
        )

    def insert_new(self, df: DataFrame, among: Column | None = None) -> DataFrame:
        """Idempotently insert rows whose keys are not yet stored, and return the inserted rows.

        Args:
            df: Rows to insert, already deduplicated by key.
            among: A key predicate that all input rows satisfy, pushed down to the stored files.
        """
        existing_df = self.read() if among is None else self.read().filter(among)
        return self.append(filter_new_rows(df, existing_df, self.key))

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table. The input may be derived from `read()`."""
        df = _conform_to_schema(df, self.schema, self.defaults)

        def write_snapshot(generation_path: str) -> None:
            if self.partition_by:
                df.write.partitionBy(*self.partition_by).parquet(
                    _snapshot_path(generation_path)
                )
            else:
                self._parts(generation_path).write(df, _snapshot_path(generation_path))

        folder = Folder(self.spark, self.path)
        folder.commit(max(folder.commits(), default=0) + 1, write_snapshot)

    def _parts(self, generation_path: str) -> PartStore:
        return PartStore(self.spark, generation_path, self.schema, self.bucket_by)


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table for frequent upserts, where each version stores only changed rows.

    Each version is written at most once, so a stream that uses micro-batch IDs as versions can
    safely replay a micro-batch. All earlier versions remain readable.

    Attributes:
        key: Primary key columns, which must be non-null. If empty, the table is append-only.
        bucket_by: Bucketing columns, for tables that are looked up by ID.
        cluster_by: Columns to sort by during compaction, for tables queried by time range, so
            that Parquet can skip data outside the range.
        merge_every: See `PartStore`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    merge_every: int = COMPACTION_INTERVAL

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return list(self._parts.added())

    def commit(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Upsert rows, which must be unique by key, as the given version (default: the next)."""
        versions = self.versions()
        if version is None:
            version = max(versions, default=0) + 1
        if version in versions:
            return
        if versions and version < versions[-1]:
            raise ValueError(f"{self.path} is already past version {version}")
        versioned_df = changes_df.select(
            *self.schema.names, lit(version).alias("_version")
        )
        self._parts.add(
            _conform_to_schema(versioned_df, self._parts.schema, {}),
            version,
            self._merged,
        )

    def read(
        self,
        as_of: int | None = None,
        where: Column | None = None,
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of a version, defaulting to the latest.

        Both filters are applied before versions are merged, so excluded rows skip that shuffle.

        Args:
            where: A predicate on columns that are immutable per key, pushed down to the files.
            keys_of: A DataFrame with the key columns. Only rows with matching keys are read.
        """
        paths = self._parts.folders(as_of)
        df = self._parts.scan(paths)
        if where is not None:
            df = df.filter(where)
        if keys_of is not None:
            df = df.join(
                keys_of.select(*self.key).distinct(), list(self.key), "left_semi"
            )
        return (self._latest(df) if len(paths) > 1 else df).select(*self.schema.names)

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by a version."""
        return self._parts.scan([self._parts.added()[version]]).drop("_version")

    def history(self) -> DataFrame:
        """Return the changes from all versions, with a `version` column."""
        changes_df = self._parts.scan(list(self._parts.added().values()))
        return changes_df.withColumnRenamed("_version", "version")

    @property
    def _parts(self) -> PartStore:
        schema = build_schema(self.schema, _version=LONG)
        return PartStore(
            self.spark, self.path, schema, self.bucket_by, self.merge_every
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.key, ["_version"]) if self.key else df

    def _merged(self, df: DataFrame) -> DataFrame:
        df = self._latest(df)
        return df.sortWithinPartitions(*self.cluster_by) if self.cluster_by else df


def _snapshot_path(generation_path: str) -> str:
    return f"{generation_path}/rows"


def _conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    input_columns = set(df.columns)
    columns = []
    for column in schema:
        name = column.name
        value = col(name) if name in input_columns else lit(defaults.get(name))
        columns.append(value.cast(column.dataType).alias(name))
    return df.select(*columns)
