"""Fixtures for the corpus tests."""

import duckdb
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from brickyield.llm.queries import BYTE_TOKENIZER
from brickyield.llm.tokenizing import tokenizer_path
from brickyield.registry import get_reference_sql
from brickyield.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import CLASHING_NAMES, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def cluttered():
    """Return a function that adds columns whose names collide with internal operator columns."""
    return lambda df: df.select(
        "*", *(lit("extra").alias(name) for name in CLASHING_NAMES)
    )


@pytest.fixture(scope="session")
def documents(tables, cluttered):
    """Return a factory for document DataFrames with extra, colliding column names.

    The factory accepts (id, text) tuples or plain texts, which get their zero-based index as ID.
    """

    def make_documents(*rows):
        rows_with_ids = (
            row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
        )
        return cluttered(tables.of(DOCUMENT_SCHEMA, *rows_with_ids))

    return make_documents


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to reference token IDs using `tokenizers`."""
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def assert_equals_its_sql(spark, data_dir):
    """Return a function that checks a single-table query against its reference SQL in DuckDB."""

    def assert_matches_reference(query, table):
        with duckdb.connect() as connection:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
            expected = connection.sql(get_reference_sql(query)).to_arrow_table()
        assert_same_rows(query(spark, data_dir).toArrow(), expected)

    return assert_matches_reference
