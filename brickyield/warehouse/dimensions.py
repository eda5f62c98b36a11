"""Incremental loads for the rate history, property, location and risk tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    regexp_extract,
    row_number,
    struct,
    trim,
    when,
)

from brickyield.functions.hazards import risk_columns_with_defaults
from brickyield.operators.picks import first_per_key, last_per_key
from brickyield.registry import query
from brickyield.schemas import HAZARDS
from brickyield.selections import advert_rows, valid_listings
from brickyield.sources.scratch import materialize
from brickyield.sources.stored import ParquetTable
from brickyield.sources.tables import read_table
from brickyield.warehouse.tables import add_rate_days, create_working_copy

MAX_DPE_CLASS_LENGTH = 2
MAX_NAME_LENGTH = 255

# A commune code starts with its department code: two digits, 2A or 2B, or three digits overseas.
_COMMUNE_CODE_PATTERN = r"\A((?!00)[0-9]{2}|2[AB])[0-9]{3}\z"
_DEPARTMENT_PATTERN = r"\A(9[78].|..)"


def append_new_rate_days(history: ParquetTable, rate_feed: DataFrame) -> None:
    """Append the latest record for each new date, assigning IDs in date order."""
    latest = last_per_key(
        rate_feed.dropna(subset="date_valeur"), ["date_valeur"], ["seq"]
    )
    daily_rates = latest.withColumnRenamed("taux_nominal_20ans", "taux_interet_moyen")
    # An unpartitioned window is safe here: there is only one row per calendar day.
    add_rate_days(
        history, daily_rates, serial=row_number().over(Window.orderBy("date_valeur"))
    )


def insert_new_properties(properties: ParquetTable, listings: DataFrame) -> None:
    """Insert new properties, using the earliest advert row for each.

    Listings do not include the property type or construction year, so those columns stay null.
    """
    property_rows = advert_rows(listings).select(
        col("listing_id").alias("property_id"),
        "seq",
        "surface",
        "nb_pieces",
        when(length("dpe") <= MAX_DPE_CLASS_LENGTH, col("dpe")).alias("dpe_class"),
    )
    properties.insert_new(first_per_key(property_rows, ["property_id"], ["seq"]))


def insert_new_communes(locations: ParquetTable, listings: DataFrame) -> None:
    """Insert new communes with well-formed codes, using their most frequent name in valid listings.

    Ties are broken by earliest occurrence. Listings do not include the postal code or the
    tight-market flag, so those columns stay null.
    """
    name = trim("ville")
    valid_name = when(length(name).between(1, MAX_NAME_LENGTH), name).alias("ville")
    with_valid_code = valid_listings(listings).filter(
        col("code_insee").rlike(_COMMUNE_CODE_PATTERN)
    )
    name_stats = with_valid_code.groupBy("code_insee", valid_name).agg(
        (-count("*")).alias("rarity"), F.min("seq").alias("seq")
    )
    candidates = name_stats.withColumn("is_unnamed", col("ville").isNull())
    communes = first_per_key(
        candidates, ["code_insee"], ["is_unnamed", "rarity", "seq"]
    )
    department = regexp_extract("code_insee", _DEPARTMENT_PATTERN, 1)
    locations.insert_new(communes.withColumn("departement", department))


def upsert_latest_risks(risks: ParquetTable, risk_feed: DataFrame) -> DataFrame:
    """Upsert the latest record for each commune into the risk table.

    Returns:
        The merged table, with each commune's `outcome`: 'inserted', 'updated' or 'unchanged'.
    """
    hazards = struct(*HAZARDS.names)
    latest = last_per_key(
        risk_feed.dropna(subset="code_insee"), ["code_insee"], ["seq"]
    )
    incoming = latest.withColumns(risk_columns_with_defaults()).select(
        "code_insee", hazards.alias("fed")
    )
    existing = risks.read().select("code_insee", hazards.alias("stored"))
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("fed") != col("stored"), "updated")
        .otherwise("unchanged")
    )
    merged = materialize(
        existing.join(incoming, "code_insee", "full")
        .withColumn("current", coalesce("fed", "stored"))
        .select("code_insee", "current.*", outcome.alias("outcome"))
    )
    risks.replace(merged)
    return merged


@query
def append_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one rate per new date to a copy of the rate history."""
    history = create_working_copy(spark, data_dir, "ref_taux")
    append_new_rate_days(history, read_table(spark, data_dir, "rate_feed"))
    return history.read()


@query
def build_property_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly listed properties to a copy of the property dimension."""
    properties = create_working_copy(spark, data_dir, "dim_properties")
    insert_new_properties(properties, read_table(spark, data_dir, "listings"))
    return properties.read()


@query
def build_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly listed communes to a copy of the location dimension."""
    locations = create_working_copy(spark, data_dir, "dim_location")
    insert_new_communes(locations, read_table(spark, data_dir, "listings"))
    return locations.read()


@query
def upsert_risk_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the risk feed into a copy of the risk table and return each row with its outcome."""
    risks = create_working_copy(spark, data_dir, "ref_georisques")
    return upsert_latest_risks(risks, read_table(spark, data_dir, "risk_feed"))
