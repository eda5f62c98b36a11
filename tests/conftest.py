"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from brickyield.registry import all_queries
from brickyield.schemas import TABLES
from brickyield.session import build_session
from tests.builders import TableFactory, make_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a DST time zone; results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the test datasets, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the data sets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    """Return the path of a dataset large enough to exercise every rule and model."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tables(spark: SparkSession) -> TableFactory:
    """Return a factory that builds small DataFrames from only the fields a test needs."""
    return TableFactory(spark)


@pytest.fixture
def answer(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., list]:
    """Return a function that runs a named query on the given rows and sorts the result ascending.

    Omitted tables are empty. Nulls sort first, and floats are compared approximately.
    """

    def run_query(name: str, **rows_by_table: list[dict]) -> list:
        input_dir = tmp_path_factory.mktemp(name)
        for table in TABLES:
            pq.write_table(
                make_arrow_table(table, *rows_by_table.get(table, ())),
                input_dir / f"{table}.parquet",
            )
        result = all_queries()[name](spark, str(input_dir)).collect()
        result.sort(key=lambda row: [(value is not None, value) for value in row])
        return [tuple(map(_approx_if_float, row)) for row in result]

    return run_query


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, nan_ok=True) if isinstance(value, float) else value
