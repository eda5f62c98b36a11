"""The listing, risk and rate feeds produced by the collectors."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from brickyield.functions.listing import is_valid
from brickyield.operators.sets import union_all
from brickyield.selections import valid_listings
from brickyield.sources.batch_folders import LISTINGS, RATES, RISKS
from brickyield.sources.scratch import materialize_as_literal
from brickyield.sources.tables import read_tables

FEED_NAMES = (LISTINGS, RISKS, RATES)


class Feeds(NamedTuple):
    """Listing, risk and rate records, each with an arrival sequence number `seq` and a `run_ts`."""

    listings: DataFrame
    risks: DataFrame
    rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        """Read the feeds from a data directory."""
        return cls(*read_tables(spark, data_dir, "listings", "risk_feed", "rate_feed"))

    def validated(self) -> "Feeds":
        """Return the feeds without the listings that fail the data quality rules."""
        return self._replace(listings=valid_listings(self.listings))

    def sizes(self, **listing_conditions: Column) -> DataFrame:
        """Return record counts per non-empty `feed` and `run_ts`, used to plan a job's steps.

        `n` counts the records, excluding invalid listings; they lie between `first_seq` and
        `last_seq`. `n_before` is the count for the feed's earlier runs and `n_total` for all its
        runs. Each of the `listing_conditions` adds a count of the listings that satisfy it.
        """
        conditions_by_feed = {LISTINGS: {"n": is_valid(), **listing_conditions}}
        records = union_all(
            df.withColumns(
                {"feed": lit(name), **conditions_by_feed.get(name, {"n": lit(True)})}
            )
            for name, df in zip(FEED_NAMES, self)
        )
        runs = records.groupBy("feed", "run_ts").agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            *(count_if(name).alias(name) for name in conditions_by_feed[LISTINGS]),
        )
        feed_window = Window.partitionBy("feed")
        n_before = F.sum("n").over(feed_window.orderBy("run_ts")) - col("n")
        return materialize_as_literal(
            runs.withColumns(
                {"n_before": n_before, "n_total": F.sum("n").over(feed_window)}
            )
        )


def distinct_runs(*dfs: DataFrame) -> DataFrame:
    """Return the distinct `run_ts` values across the DataFrames."""
    return union_all(df.select("run_ts") for df in dfs).distinct()
