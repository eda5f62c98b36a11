"""Definitions, catalog registration and seeding for the six star schema tables."""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from brickyield.operators.picks import first_per_key
from brickyield.operators.sets import union_all
from brickyield.registry import query
from brickyield.schemas import HAZARD_DEFAULTS, TABLES
from brickyield.sources.parts import location_clause
from brickyield.sources.scratch import materialize, create_scratch_folder
from brickyield.sources.stored import ParquetTable
from brickyield.sources.tables import read_table, read_tables

TABLE_KEYS = {
    "fact_listings": ("listing_id",),
    "dim_properties": ("property_id",),
    "dim_location": ("code_insee",),
    "ref_georisques": ("code_insee",),
    "ref_taux": ("id",),
    "agg_market_trends": ("ville", "date_jour"),
}
GROWING_TABLES = ("fact_listings", "dim_properties")
SEEDED_TABLES = ("dim_location", "ref_georisques", "ref_taux")

# Seed data for a warehouse with no reference data: five large communes, their
# flood, industrial and seismic risks, and a loan rate with its usury ceiling.
_SEED_LOCATIONS = [
    ("75056", "Paris", "75001", "75", True),
    ("69123", "Lyon", "69000", "69", True),
    ("13055", "Marseille", "13000", "13", True),
    ("33063", "Bordeaux", "33000", "33", True),
    ("42218", "Saint-Étienne", "42000", "42", False),
]
_SEED_RISKS = [
    ("75056", True, False, 1),
    ("69123", True, True, 2),
    ("13055", True, True, 3),
    ("33063", True, False, 2),
    ("42218", False, True, 2),
]
_SEED_RATES_PCT = (3.5, 5.5)


@dataclass(frozen=True)
class Warehouse:
    """The star schema, stored as Parquet under one root directory."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> ParquetTable:
        """Return the named table. Risk columns omitted from an insert default to 'no risk'."""
        path = f"{self.root}/{name}"
        key = TABLE_KEYS[name]
        bucket_columns = key if name in GROWING_TABLES else ()
        return ParquetTable(
            self.spark,
            path,
            TABLES[name],
            key,
            defaults=HAZARD_DEFAULTS,
            bucket_by=bucket_columns,
        )

    def create(self, database: str) -> None:
        """Create any missing tables and register all six as external tables in a catalog database.

        Existing data is preserved, even if the database is dropped. Call this again after
        writing to a table to point the catalog at the new files.
        """
        db_location = location_clause(self.spark, f"{self.root}/_catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) {db_location}", [database]
        )
        for name in TABLE_KEYS:
            table = self.table(name)
            definition = f"({_column_definitions(table)}) {table.storage_clause()}"
            qualified_name = f"{database}.{name}"
            if self.spark.catalog.tableExists(qualified_name):
                if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{qualified_name} already exists and is not a warehouse table"
                    )
                self.spark.sql("DROP TABLE IDENTIFIER(?)", [qualified_name])
            self.spark.sql(f"CREATE TABLE IDENTIFIER(?) {definition}", [qualified_name])

    def seed(self, locations: DataFrame, risks: DataFrame, rates: DataFrame) -> None:
        """Insert locations and risks for new communes, and one rate per new date."""
        self.table("dim_location").insert_new(locations)
        self.table("ref_georisques").insert_new(risks)
        daily_rates = first_per_key(
            rates.dropna(subset="date_valeur"), ["date_valeur"], ["id"]
        )
        add_rate_days(self.table("ref_taux"), daily_rates, serial=col("id"))


def add_rate_days(
    history: ParquetTable, daily_rates: DataFrame, serial: Column
) -> None:
    """Append rates for new dates, setting each ID to the current maximum ID plus `serial`."""
    existing = history.read()
    max_id = existing.agg(coalesce(F.max("id"), lit(0))).scalar()
    new_rates = daily_rates.join(existing, "date_valeur", "left_anti")
    history.append(new_rates.withColumn("id", max_id + serial))


def build_seed_data(spark: SparkSession, today: date) -> list[DataFrame]:
    """Return the built-in locations, risks and rate as arguments for `Warehouse.seed`."""
    rows = (_SEED_LOCATIONS, _SEED_RISKS, [(1, today, *_SEED_RATES_PCT)])
    return [
        spark.createDataFrame(data, TABLES[name])
        for name, data in zip(SEEDED_TABLES, rows)
    ]


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse scoped to the Spark application."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def create_working_copy(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    """Create a writable copy of a warehouse table for jobs run on a read-only data directory."""
    table = create_scratch_warehouse(spark).table(name)
    table.replace(read_table(spark, data_dir, name))
    return table


def _column_definitions(table: ParquetTable) -> str:
    return ", ".join(
        f"{column.name} {column.dataType.simpleString()}"
        + (
            f" DEFAULT {table.defaults[column.name]}"
            if column.name in table.defaults
            else ""
        )
        for column in table.schema
    )


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        lit(name).alias("table_name"),
        lit(",".join(df.columns)).alias("column_names"),
        count("*").alias("n_rows"),
    )


@query
def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed a warehouse twice, then return each table's column names and row count."""
    warehouse = create_scratch_warehouse(spark)
    database = f"brickyield_{uuid.uuid4().hex}"
    try:
        for _ in range(2):
            warehouse.create(database)
            warehouse.seed(*read_tables(spark, data_dir, *SEEDED_TABLES))
        summaries = (
            _describe_table(name, spark.table(f"{database}.{name}"))
            for name in TABLE_KEYS
        )
        return materialize(union_all(summaries))
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
