"""Tests for language identification on synthetic languages and held-out documents."""

import pytest
from pyspark.sql.functions import col, when

from brickyield.llm import queries
from brickyield.llm.language import LanguageIdentifier, train_dictionaries
from tests.llm.corpora import generate_text

SYLLABLES = {
    "north": "ka lo mi ru ten sha bor",
    "south": "zé qui fwa gyp oux jeç",
    "east": "да ру ми ко",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def examples(tables, cluttered):
    rows = [
        (lang, generate_text(n, 150, SYLLABLES[lang]))
        for lang in SYLLABLES
        for n in range(20)
    ]
    edge_cases = [(None, "unlabelled"), ("mute", "123"), ("mute", None)]
    return cluttered(tables.of(LABELLED_SCHEMA, *rows, *edge_cases, *[rows[25]] * 100))


@pytest.fixture(scope="module")
def identifier(spark, examples):
    return LanguageIdentifier(spark, train_dictionaries(examples))


@pytest.fixture(scope="module")
def verdicts(documents):
    def predict_languages(identifier, *texts):
        return [
            row[0] for row in documents(*texts).select(identifier.identify()).collect()
        ]

    return predict_languages


def test_dictionaries_are_bounded_ordered_and_ignore_duplicates(examples):
    dictionaries = train_dictionaries(examples, examples=5, passages=3)
    assert list(dictionaries) == ["south", "east", "north"]
    assert all(len(content.decode()) <= 3 * 257 for content in dictionaries.values())
    assert (
        train_dictionaries(examples.distinct(), examples=5, passages=3) == dictionaries
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(examples, max_languages=2)


@pytest.mark.parametrize("words", [12, 200, 200_000])
def test_identifies_languages_regardless_of_length_and_case(
    identifier, verdicts, words
):
    texts = [
        generate_text(99, words, syllables).upper().replace(" ", "!! ")
        for syllables in SYLLABLES.values()
    ]
    predictions = verdicts(identifier, *texts)
    assert [(pred.lang, pred.accepted) for pred in predictions] == [
        (lang, True) for lang in SYLLABLES
    ]
    assert all(0.5 <= pred.score <= 1 for pred in predictions)


def test_prediction_uses_full_text(identifier, verdicts):
    text = (
        generate_text(98, 3000, SYLLABLES["north"])
        + " "
        + generate_text(99, 30_000, SYLLABLES["south"])
    )
    assert verdicts(identifier, text)[0].lang == "south"


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(
    identifier, verdicts
):
    predictions = verdicts(identifier, None, "", " 12 ?! 🏡", "日本語のテキスト")
    assert predictions == [*[("und", 0, 0, False)] * 3, ("south", 0, 0, False)]


def test_drop_rejected_leaves_accepted_documents_unchanged(identifier, documents):
    accepted_rows = [(None, generate_text(99, 50, SYLLABLES["east"]))] * 2
    accepted_df = identifier.drop_rejected(documents(*accepted_rows, None, "日本語"))
    assert accepted_df.collect() == documents(*accepted_rows).collect()
    assert identifier.drop_rejected(documents()).isEmpty()


def test_handles_one_or_zero_trained_languages(spark, tables, identifier, verdicts):
    text = generate_text(99, 50, SYLLABLES["north"])
    monolingual_identifier = LanguageIdentifier(
        spark, {"north": identifier.dictionaries["north"]}
    )
    assert [
        pred.accepted for pred in verdicts(monolingual_identifier, text, "日本語")
    ] == [True, False]
    untrained_identifier = LanguageIdentifier(
        spark, train_dictionaries(tables.of(LABELLED_SCHEMA))
    )
    assert verdicts(untrained_identifier, text) == [("und", 0, 0, False)]


@pytest.mark.whole_data
def test_identifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    documents_df = queries.read_corpus_table(spark, data_dir, "documents")
    masked_lang = when(queries.is_held_out(), "leak").otherwise(col("lang"))
    documents_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions_pdf = (
        queries.document_languages(spark, str(tmp_path))
        .join(documents_df, "doc_id")
        .toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert "leak" not in set(predictions_pdf.lang_pred)
    assert (held_out_pdf.lang == held_out_pdf.lang_pred).mean() >= 0.98
    assert held_out_pdf.accepted.mean() >= 0.97
