"""Stage each run's feeds as files for enrichment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    explode,
    from_json,
    length,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from brickyield import schemas
from brickyield.functions.times import batch_id_of
from brickyield.operators.sets import union_all
from brickyield.plans.feeds import FEED_NAMES, Feeds
from brickyield.registry import query
from brickyield.sources.batch_folders import (
    FILE_POSITION,
    LISTINGS,
    RATES,
    RISKS,
    BatchFolders,
)
from brickyield.sources.scratch import create_scratch_folder


def with_file_position(df: DataFrame, feed: str, feed_sizes: DataFrame) -> DataFrame:
    """Add file position columns to a feed's rows, keeping only the runs in `Feeds.sizes`."""
    joined = df.join(feed_sizes.filter(col("feed") == feed), "run_ts")
    seq, first, last = (
        col(name).cast("double") for name in ("seq", "first_seq", "last_seq")
    )
    estimated_rank = col("n_before") + col("n") * (seq - first) / (last - first + 1)
    return joined.withColumns(
        {
            "batch_id": batch_id_of(col("run_ts")),
            "position": col("seq"),
            "share": try_divide(estimated_rank, "n_total"),
        }
    )


def staged_records(feeds: Feeds, feed_sizes: DataFrame) -> dict[str, DataFrame]:
    """Return the records to stage by feed: all listings, all risks and each run's last rate."""
    listings, risks, rates = (
        with_file_position(df, feed, feed_sizes) for df, feed in zip(feeds, FEED_NAMES)
    )
    return {
        LISTINGS: listings.select(*FILE_POSITION, *schemas.LISTING.names),
        RISKS: risks.select(*FILE_POSITION, *schemas.RISK.names),
        RATES: rates.filter("seq = last_seq").select(
            *FILE_POSITION, *schemas.RATE.names
        ),
    }


def find_empty_feeds(feed_sizes: DataFrame, feed_names: Sequence[str]) -> DataFrame:
    """Return the (`batch_id`, `feed`) pairs that have no records, among `feed_names`."""
    non_empty = collect_set(when(col("n") > 0, col("feed"))).alias("filled")
    batches = feed_sizes.groupBy(batch_id_of(col("run_ts")).alias("batch_id")).agg(
        non_empty
    )
    empty_feeds = array_except(lit(list(feed_names)), "filled")
    return batches.select("batch_id", explode(empty_feeds).alias("feed"))


def stage_feeds(feeds: Feeds, folders: BatchFolders) -> None:
    """Stage the valid listings, risks and rate of every run, overwriting all three of its feeds.

    A run is staged even if none of its listings is valid.
    """
    feed_sizes = feeds.sizes()
    records = union_all(staged_records(feeds.validated(), feed_sizes).values())
    folders.write_records(records, find_empty_feeds(feed_sizes, FEED_NAMES))


def staged_totals(folders: BatchFolders) -> DataFrame:
    """Compute control totals for each staged batch from its files."""
    listings, risks, rates = folders.read(LISTINGS, RISKS, RATES)

    def parse_lines(lines: DataFrame, alias: str, schema: StructType) -> DataFrame:
        return lines.select("batch_id", from_json("line_text", schema).alias(alias))

    records = union_all(
        [
            parse_lines(
                listings,
                "listing",
                schemas.only(schemas.LISTING, "price", "description"),
            ),
            parse_lines(risks, "risk", schemas.RISK),
            parse_lines(rates, "rate", schemas.RATE),
        ]
    )
    totals = records.groupBy("batch_id").agg(
        count("listing").alias("n_listings"),
        F.sum("listing.price").alias("total_price"),
        F.sum(length("listing.description")).alias("description_chars"),
        count("risk").alias("n_risks"),
        F.max("rate.taux_nominal_20ans").alias("taux_nominal_20ans"),
    )
    return totals.fillna({"total_price": 0.0, "description_chars": 0})


@query
def stage_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each run's valid listings, risks and rate as JSON, and return the control totals."""
    folders = BatchFolders(spark, create_scratch_folder(spark, "batches"))
    stage_feeds(Feeds.read(spark, data_dir), folders)
    return staged_totals(folders)
