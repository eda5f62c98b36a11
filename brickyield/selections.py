"""Listing filters and lookups shared by most jobs. All of them support streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from brickyield.functions import listing


def valid_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that pass the data quality rules."""
    return listings.filter(listing.is_valid())


def advert_rows(listings: DataFrame) -> DataFrame:
    """Return valid listings that have a UUID, adding `listing_id` to track adverts over time."""
    with_uuid = valid_listings(listings).filter(listing.has_uuid())
    return with_uuid.withColumn("listing_id", listing.listing_id())


def located_listings(listings: DataFrame) -> DataFrame:
    """Return valid listings that have a commune code, adding price per square metre (`prix_m2`)."""
    located = valid_listings(listings).filter(col("code_insee").isNotNull())
    return located.withColumn("prix_m2", listing.price_per_m2())


def with_department(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the commune's `departement`; null if it is unknown."""
    return df.join(locations.select("code_insee", "departement"), "code_insee", "left")


def with_city_label(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the commune's name as `ville`, falling back to its code if the name is unknown."""
    joined = df.join(locations.select("code_insee", "ville"), "code_insee", "left")
    return joined.withColumn("ville", coalesce("ville", "code_insee"))
