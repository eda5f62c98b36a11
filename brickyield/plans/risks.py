"""Parse raw hazard service responses into one risk record per run and commune."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    forall,
    get,
    get_json_object,
    lit,
    schema_of_variant,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType, VariantType

from brickyield.functions import hazards
from brickyield.functions.times import day_of
from brickyield.operators.json_records import decode_json
from brickyield.operators.picks import last_per_key
from brickyield.operators.sets import sum_metrics
from brickyield.registry import query
from brickyield.schemas import HAZARDS, build_schema
from brickyield.sources.scratch import materialize, create_scratch_folder
from brickyield.sources.stored import ParquetTable
from brickyield.sources.tables import read_table

log = logging.getLogger(__name__)

OUTCOMES_WORST_FIRST = ("error", "no_data", "ok")

_RISK_ENTRY_SCHEMA = build_schema(
    libelle_risque_long=VariantType(), classement_sismique=VariantType()
)
_RUN_AND_COMMUNE = ("run_ts", "code_insee")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Classify each response by `outcome` and extract the three risk columns if it is 'ok'.

    A successful response is 'ok' if its data is a non-empty list of objects, or 'no_data' if its
    data is missing, null or empty. Anything else is an 'error' but does not fail the job.
    """
    body = when(col("status") == 200, col("body"))
    decoded = decode_json(
        responses, body, build_schema(data=ArrayType(_RISK_ENTRY_SCHEMA))
    )

    entries = col("data")
    is_ok = (array_size(entries) > 0) & forall(entries, lambda entry: entry.isNotNull())
    # A type mismatch also decodes to null, so check the raw body to detect missing data.
    is_missing = get_json_object("body", "$.data").isNull()
    is_empty = coalesce(array_size(entries) == 0, is_missing)
    outcome = (
        when(is_ok, "ok")
        .when(col("is_record") & is_empty, "no_data")
        .otherwise("error")
    )

    # Variants lose number formatting (3 vs. 3.0), so re-read decimals and doubles from the body.
    seismic_class = get(entries, 0)["classement_sismique"]
    seismic_text = when(
        schema_of_variant(seismic_class).rlike("^(DECIMAL|DOUBLE)"),
        get_json_object("body", "$.data[0].classement_sismique"),
    ).otherwise(seismic_class.try_cast("string"))
    risk_cols = {
        "risque_inondation": hazards.contains_hazard(entries, hazards.FLOOD_LABEL),
        "risque_industriel": hazards.contains_hazard(entries, hazards.INDUSTRIAL_LABEL),
        "risque_sismique": hazards.parse_seismic_level(seismic_text),
    }
    return decoded.select(
        *_RUN_AND_COMMUNE,
        "response_id",
        "status",
        outcome.alias("outcome"),
        *(when(is_ok, risk).alias(name) for name, risk in risk_cols.items()),
    )


def select_best_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response with the best outcome for each run and commune."""
    priority = array_position(lit(list(OUTCOMES_WORST_FIRST)), col("outcome"))
    ranked = parse_responses(responses).withColumn("merit", priority)
    return last_per_key(ranked, _RUN_AND_COMMUNE, ["merit", "response_id"]).drop(
        "merit"
    )


def extract_risk_records(best_responses: DataFrame) -> DataFrame:
    """Extract risk records from the 'ok' rows returned by `select_best_responses`."""
    ok_responses = best_responses.filter(col("outcome") == "ok")
    return ok_responses.select(*_RUN_AND_COMMUNE, "response_id", *HAZARDS.names)


def collection_report(best_responses: DataFrame) -> DataFrame:
    """Count each run's communes by outcome and list those without data.

    `best_responses` has one row per run and commune, so the commune count bounds the list size.
    """
    outcome = col("outcome")
    no_data_communes = collect_list(when(outcome == "no_data", col("code_insee")))
    return best_responses.groupBy("run_ts").agg(
        count_if(outcome == "ok").alias("n_collected"),
        count_if(outcome == "no_data").alias("n_no_data"),
        count_if(outcome == "error").alias("n_error"),
        array_join(sort_array(no_data_communes), ", ").alias("communes_without_data"),
    )


def write_risks(responses: DataFrame, output_path: str) -> ParquetTable:
    """Write risk records to `<output_path>/records` and a run report to `<output_path>/report`."""
    best = materialize(select_best_responses(responses))
    records = ParquetTable.holding(
        extract_risk_records(best), f"{output_path}/records", _RUN_AND_COMMUNE
    )
    report = ParquetTable.holding(
        collection_report(best), f"{output_path}/report", ["run_ts"]
    )
    counts = sum_metrics(
        best, **{name: col("outcome") == name for name in OUTCOMES_WORST_FIRST}
    )
    log.info(
        "Collected risks: %s; communes without data are listed in %s",
        counts,
        report.path,
    )
    return records


def service_health(responses: DataFrame) -> DataFrame:
    """Count distinct responses by day, HTTP status and outcome."""
    outcomes = parse_responses(responses).withColumn("run_date", day_of(col("run_ts")))
    return outcomes.groupBy("run_date", "status", "outcome").agg(
        count_distinct("response_id").alias("n_responses")
    )


@query
def build_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one risk record per run and commune, taken from its latest valid response."""
    responses = read_table(spark, data_dir, "risk_responses")
    return write_risks(responses, create_scratch_folder(spark, "risks")).read()


@query
def risk_collection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected and failed communes per run, and list those without data."""
    return collection_report(
        select_best_responses(read_table(spark, data_dir, "risk_responses"))
    )


@query
def hazard_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily hazard service responses by status and outcome, including retries."""
    return service_health(read_table(spark, data_dir, "risk_responses"))
