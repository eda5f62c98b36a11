"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brickyield.llm import __main__ as command_line
from brickyield.llm.queries import read_corpus_table
from brickyield.sources.scratch import materialize
from tests.builders import collect_sorted
from tests.llm.corpora import replace_random_words, generate_text

NORTH = "ka lo mi ru ten sha bor"
SOUTH = "zé qui fwa gyp oux jeç"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def inject_insults(text: str) -> str:
    """Insert a synthetic insult at multiple positions in the text."""
    return text.replace(" ka", " snurp ka")


@pytest.fixture(scope="module")
def folder(tables, cluttered, tmp_path_factory):
    rows = [(n, generate_text(n, 150, NORTH), "north") for n in range(40)]
    rows += [(n, generate_text(n, 150, SOUTH), "south") for n in range(40, 60)]
    rows += [
        (n, inject_insults(generate_text(n, 150, NORTH)), "north")
        for n in range(60, 71)
    ]
    rows += [
        (80, None, None),
        (81, "", "north"),
        (82, "12 34", "north"),
        (83, "日本語", None),
    ]
    rows += [(84, rows[1][1].replace(" ", "\n"), "north"), rows[2]]
    rows += [
        (85, replace_random_words(rows[3][1], 1, 1), None),
        (None, generate_text(99, 30_000, SOUTH), None),
    ]
    labels_df = tables.of(
        "doc_id long, toxic int", *((n, int(n >= 60)) for n in range(70))
    )

    path = tmp_path_factory.mktemp("corpus")
    cluttered(tables.of(DOCUMENT_SCHEMA, *rows)).write.parquet(
        f"{path}/documents.parquet"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_filter_stages_drop_expected_rows_and_remaining_rows_are_packed(
    spark, folder, library_ids
):
    documents_df, dropped_by_stage = read_corpus_table(spark, folder, "documents"), {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, documents_df, folder))
        assert filtered_df.schema == documents_df.schema
        dropped_rows = Counter(documents_df.collect()) - Counter(filtered_df.collect())
        dropped_by_stage[name], documents_df = (
            sorted(row.doc_id for row in dropped_rows.elements()),
            filtered_df,
        )
    assert dropped_by_stage == {
        "language_id": [80, 81, 82, 83],
        "toxicity": list(range(60, 71)),
        "exact_dedup": [2, 84],
        "jaccard_join": [85],
    }
    token_counts_df = (
        packing_stage(spark, documents_df, folder)
        .groupBy("doc_id")
        .agg(F.sum("length"))
    )
    expected = {
        row.doc_id: len(library_ids(row.text)) + 1 for row in documents_df.collect()
    }
    assert dict(token_counts_df.collect()) == expected


def test_cli_runs_single_operator(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main([folder, "exact_copies", "--output", f"{tmp_path}/copies"])
    output_df = spark.read.parquet(f"{tmp_path}/copies")
    assert collect_sorted(output_df.filter("NOT kept"), "doc_id") == [2, 81, 84]


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert (
        collect_sorted(corpus_pipeline.run(spark, str(tmp_path)), "sequence_id") == []
    )
