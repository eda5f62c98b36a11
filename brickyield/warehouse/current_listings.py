"""Maintain the current state of each listing, which the insert-only fact table does not track."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, struct

from brickyield.functions.times import week_start
from brickyield.operators.sets import union_all
from brickyield.operators.slices import split_by_range
from brickyield.registry import query
from brickyield.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from brickyield.selections import advert_rows
from brickyield.sources.scratch import materialized, create_scratch_folder
from brickyield.sources.stored import VersionedTable
from brickyield.sources.tables import read_table

_LATEST_ATTRIBUTES_SCHEMA = build_schema(
    last_seq=LONG, code_insee=STRING, surface=INT, price=DOUBLE, dpe=STRING
)
_STATE_SCHEMA = build_schema(
    _LATEST_ATTRIBUTES_SCHEMA, first_seen=TIMESTAMP_NTZ, last_seen=TIMESTAMP_NTZ
)


def current_listings_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table at `path` of each listing's latest attributes and first/last seen times."""
    key = ["listing_id"]
    return VersionedTable(
        spark,
        path,
        build_schema(build_schema(listing_id=STRING), _STATE_SCHEMA),
        key,
        bucket_by=key,
    )


def upsert_listings(
    table: VersionedTable, listings: DataFrame, version: int | None = None
) -> None:
    """Upsert listings into the table as one version, writing only new or changed rows.

    Attributes come from the incoming or existing row with the highest `seq`, so the upsert is
    idempotent and independent of how batches are split or ordered.
    """
    incoming = advert_rows(listings).withColumns(
        {
            "last_seq": col("seq"),
            "first_seen": col("run_ts"),
            "last_seen": col("run_ts"),
        }
    )
    state = struct(*_STATE_SCHEMA.names)
    existing = table.read(keys_of=incoming).withColumn("stored", state)
    merged = (
        union_all([incoming.select(*table.schema.names), existing])
        .groupBy("listing_id")
        .agg(
            F.max(struct(*_LATEST_ATTRIBUTES_SCHEMA.names)).alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("stored").alias("stored"),
        )
        .select("*", "latest.*")
    )
    table.commit(merged.filter(~state.eqNullSafe(col("stored"))), version)


def write_weekly_versions(table: VersionedTable, listings: DataFrame) -> None:
    """Commit the n-th week that has listings as version n, leaving existing versions unchanged."""
    week_start_col = week_start(col("run_ts")).alias("monday")
    fields = ("seq", "run_ts", "id", "code_insee", "surface", "price", "dpe")
    with materialized(
        advert_rows(listings).select(*fields, week_start_col), ["monday"]
    ) as adverts:
        weeks = sorted(adverts.select("monday").distinct().collect())
        for version, (start_date,) in enumerate(weeks, start=1):
            upsert_listings(table, adverts.filter(col("monday") == start_date), version)


def describe_versions(table: VersionedTable) -> DataFrame:
    """Summarize each version against the previous one in a single scan of the change history.

    A listing changes at most once per version, and the unpartitioned window sees only one row
    per version, so both windows stay small.
    """
    old_price = lag("price").over(Window.partitionBy("listing_id").orderBy("version"))
    changes = table.history().withColumn("old_price", old_price)
    version_deltas = changes.groupBy(
        col("version").cast("int").alias("version_no")
    ).agg(
        F.max("last_seen").alias("last_seen"),
        count_if(col("old_price").isNull()).alias("n_added"),
        count_if(col("old_price") != col("price")).alias("n_repriced"),
        F.sum(col("price") - coalesce("old_price", lit(0))).alias("value_added"),
    )
    cumulative_window = Window.orderBy("version_no")
    n_rows = F.sum("n_added").over(cumulative_window)
    return version_deltas.select(
        "version_no",
        week_start(F.max("last_seen").over(cumulative_window)).alias("week_start"),
        n_rows.alias("n_rows"),
        "n_added",
        "n_repriced",
        (F.sum("value_added").over(cumulative_window) / n_rows).alias("prix_moyen"),
    )


@query
def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all listings in batches and return the current state of each listing."""
    table = current_listings_table(spark, create_scratch_folder(spark, "current"))
    for batch_df in split_by_range(read_table(spark, data_dir, "listings"), "seq"):
        upsert_listings(table, batch_df)
    return table.read()


@query
def listing_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly versions of the current listings and compare each with the previous one."""
    table = current_listings_table(spark, create_scratch_folder(spark, "weekly"))
    write_weekly_versions(table, read_table(spark, data_dir, "listings"))
    return describe_versions(table)
