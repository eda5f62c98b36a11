"""Commune risk history and the listing value exposed to each hazard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, when

from brickyield.functions.numbers import is_positive
from brickyield.operators.ordered import (
    OrderedGroups,
    agg_following,
    before,
    agg_over_group,
)
from brickyield.plans.enrichment import with_risks
from brickyield.registry import query
from brickyield.schemas import HAZARDS, RISK
from brickyield.selections import with_department
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import read_table, read_tables

EXPOSED_SEISMIC_LEVEL = 3


def risk_versions(risk_feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each commune's risks, ignoring incomplete records."""
    records = risk_feed.dropna(subset=RISK.names)
    commune_groups = OrderedGroups.measure(records, ["code_insee"], ["run_ts", "seq"])
    hazards, one = struct(*HAZARDS.names), lit(1)
    numbered = commune_groups.annotate(
        records,
        previous=before(F.max, struct("run_ts", "seq", hazards.alias("hazards"))),
        n_earlier=before(F.sum, one),
        n_total=agg_over_group(F.sum, one),
    )
    changes = numbered.filter(~hazards.eqNullSafe(col("previous.hazards"))).drop(
        "previous"
    )
    versions = commune_groups.annotate(
        materialize(changes.fillna({"n_earlier": 0})),
        n_versions_before=before(F.sum, one),
        successor=agg_following(F.min, struct("n_earlier", "run_ts")),
    )
    return versions.select(
        "code_insee",
        (coalesce("n_versions_before", lit(0)) + 1).cast("int").alias("version_no"),
        *HAZARDS.names,
        col("run_ts").alias("valid_from"),
        col("successor.run_ts").alias("valid_to"),
        (coalesce("successor.n_earlier", "n_total") - col("n_earlier")).alias(
            "n_records"
        ),
    )


def risk_exposure(
    facts: DataFrame, locations: DataFrame, risks: DataFrame
) -> DataFrame:
    """Compute exposed value by hazard and mean exposed and unexposed yields per department."""
    priced_facts = facts.filter(is_positive(col("prix_acquisition")))
    enriched = with_department(
        with_risks(priced_facts, risks, ["code_insee"]), locations
    )
    flood = col("risque_inondation")
    industrial = col("risque_industriel")
    seismic = col("risque_sismique") >= EXPOSED_SEISMIC_LEVEL
    is_exposed = flood | industrial | seismic
    has_risk_data = col("risques_complets")
    conditions = {
        "total_value": lit(True),
        "flood_value": flood,
        "industrial_value": industrial,
        "seismic_value": seismic,
        "uncovered_value": ~has_risk_data,
    }
    price = col("prix_acquisition")
    yield_pct = col("rentabilite_brute")
    return enriched.groupBy("departement").agg(
        count("*").alias("nb_annonces"),
        *(
            F.sum(when(cond, price).otherwise(0.0)).alias(name)
            for name, cond in conditions.items()
        ),
        avg(when(is_exposed, yield_pct)).alias("yield_exposed"),
        avg(when(has_risk_data & ~is_exposed, yield_pct)).alias("yield_safe"),
    )


@query
def risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's risk history, with the validity period of each version."""
    return risk_versions(read_table(spark, data_dir, "risk_feed"))


@query
def risk_exposure_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listing value exposed to flood, industrial and seismic risk per department."""
    table_names = ("fact_listings", "dim_location", "ref_georisques")
    return risk_exposure(*read_tables(spark, data_dir, *table_names))
