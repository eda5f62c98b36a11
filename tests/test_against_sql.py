"""Tests that every query with reference SQL matches DuckDB's result on the same input files."""

from pathlib import Path

import pytest

from brickyield.registry import all_queries, get_reference_sql
from tests.comparison import assert_same_rows, run_sql
from tests.variants import write_edge_case_tables, write_empty_tables

pytestmark = pytest.mark.whole_data

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name for name, query_fn in QUERIES.items() if get_reference_sql(query_fn)
]


@pytest.fixture(scope="module")
def folders(data_root, data_dir, tmp_path_factory) -> dict[str, Path]:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(data_root / "sf0.001", edge_case_dir)
    write_empty_tables(data_root / "sf0.001", empty_dir)
    return {"given": Path(data_dir), "awkward": edge_case_dir, "empty": empty_dir}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("variant", ["given", "awkward", "empty"])
def test_query_matches_reference_sql(spark, folders, variant, name):
    input_dir = str(folders[variant])
    query_fn = QUERIES[name]
    actual = query_fn(spark, input_dir).drop("spark_processed_at").toArrow()
    assert_same_rows(actual, run_sql(get_reference_sql(query_fn), input_dir))


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, folders, name
):
    assert QUERIES[name](spark, str(folders["empty"])).collect() == []
