"""Market trend aggregates: average price per square metre and listing count by city and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from brickyield.functions.listing import price_per_m2
from brickyield.functions.times import strict_date
from brickyield.registry import query
from brickyield.selections import valid_listings
from brickyield.sources.stored import ParquetTable
from brickyield.sources.tables import read_table
from brickyield.warehouse.tables import TABLE_KEYS, create_scratch_warehouse

TREND_KEY = TABLE_KEYS["agg_market_trends"]


def trend_rows(listings: DataFrame) -> DataFrame:
    """Return valid listings with a city and a valid batch date, adding `date_jour` and `prix_m2`."""
    derived_columns = {
        "date_jour": strict_date(col("batch_date")),
        "prix_m2": price_per_m2(),
    }
    return (
        valid_listings(listings).withColumns(derived_columns).dropna(subset=TREND_KEY)
    )


def daily_trends(df: DataFrame) -> DataFrame:
    """Aggregate the output of `trend_rows` by city and day."""
    return df.groupBy(*TREND_KEY).agg(
        avg("prix_m2").alias("prix_m2_moyen"),
        count("*").cast("int").alias("nb_annonces"),
    )


def merge_trends(partial_trends: DataFrame) -> DataFrame:
    """Merge partial aggregates of disjoint sets of listings into one row per city and day."""
    listing_count = F.sum("nb_annonces")
    weighted_sum = F.sum(col("prix_m2_moyen") * col("nb_annonces"))
    return partial_trends.groupBy(*TREND_KEY).agg(
        (weighted_sum / listing_count).alias("prix_m2_moyen"),
        listing_count.cast("int").alias("nb_annonces"),
    )


def rebuild_trends(trends: ParquetTable, listings: DataFrame) -> None:
    """Overwrite the table with aggregates of all listings. This operation is idempotent."""
    trends.replace(daily_trends(trend_rows(listings)))


@query
def market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market trend table; late-arriving listings count towards their collection date."""
    trends = create_scratch_warehouse(spark).table("agg_market_trends")
    rebuild_trends(trends, read_table(spark, data_dir, "listings"))
    return trends.read()
