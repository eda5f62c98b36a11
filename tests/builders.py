"""Builders for small test tables. All data is synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brickyield.schemas import TABLES

# Two hours before daylight saving time starts in Europe/Paris.
MIDNIGHT = datetime(2025, 3, 30)
COMMUNE = "01001"


def at(hours: float) -> datetime:
    """Return `MIDNIGHT` offset by the given number of hours."""
    return MIDNIGHT + timedelta(hours=hours)


def make_uuid(number: int) -> str:
    """Build a well-formed UUID that sorts in the same order as `number`."""
    return f"abcdef00-0000-4000-8000-{number:012d}"


def listing(number: int, **overrides: object) -> dict:
    """Build a valid listing record with optional field overrides."""
    defaults = {
        "code_insee": COMMUNE,
        "surface": 50,
        "nb_pieces": 2,
        "price": 200_000.0,
    }
    return {"id": make_uuid(number), **defaults, **overrides}


def make_rate_page(cell_html: str) -> str:
    """Build an HTML page with the given markup in its rate index cell."""
    return f'<div class="card-body"><table><tr><td>day</td><td>{cell_html}</td></tr></table></div>'


def make_message(
    topic: str, offset: int, value: dict | bytes | None, **fields: object
) -> dict:
    """Build a message record, serializing `value` as JSON if it is a dictionary."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return {"topic": topic, "msg_offset": offset, "msg_value": payload, **fields}


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    rows = df.select(*columns).sort(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def make_arrow_table(name: str, *rows: dict) -> pa.Table:
    """Build an Arrow table with the named schema, filling in row numbers, timestamps and nulls."""
    sequence_columns = ("seq", "response_id", "page_id", "line_id")
    defaults = {
        "run_ts": MIDNIGHT,
        "sent_at": MIDNIGHT,
        "msg_partition": 0,
        "status": 200,
    }
    records = [
        dict.fromkeys(sequence_columns, n) | defaults | row
        for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLES[name]))


def make_rows(fields: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated field names."""
    return [dict(zip(fields.split(), row, strict=True)) for row in rows]


def make_listings(fields: str, *rows: tuple) -> list[dict]:
    """Build listings numbered from 1, overriding valid defaults with the given fields."""
    return [
        listing(n, **row) for n, row in enumerate(make_rows(fields, *rows), start=1)
    ]


def make_facts(fields: str, *rows: tuple) -> list[dict]:
    """Build fact rows with only the given fields and a listing ID numbered from 1."""
    return [
        {"listing_id": make_uuid(n), **row}
        for n, row in enumerate(make_rows(fields, *rows), start=1)
    ]


class TableFactory:
    """Builds DataFrames, filling in row numbers, timestamps and nulls."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def __call__(self, name: str, *rows: dict) -> DataFrame:
        """Build a DataFrame with the named table's schema."""
        return self._spark.createDataFrame(make_arrow_table(name, *rows), TABLES[name])

    def of(self, schema: StructType | str, *rows: dict | tuple) -> DataFrame:
        """Build a DataFrame with the given schema from dictionaries or tuples."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        return self._spark.createDataFrame(table, schema)
