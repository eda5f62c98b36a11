"""Tests for listing validation, risk response parsing, rate extraction and publishing."""

import json
from collections import Counter
from datetime import UTC, date

import pytest

from brickyield.errors import DataQualityError
from brickyield.plans import rates, risks
from brickyield.plans.feeds import Feeds
from brickyield.plans.publishing import publish, publish_feeds
from brickyield.plans.validation import write_validated_listings
from brickyield.sources import topics
from brickyield.sources.brokers import (
    FolderBroker,
    KafkaBroker,
    Subscription,
    from_kafka_rows,
    to_kafka_rows,
)
from tests.builders import COMMUNE, at, listing, make_rate_page, collect_sorted


def response(body: str | None, **fields: object) -> dict:
    return {"code_insee": COMMUNE, "body": body, **fields}


def test_valid_and_invalid_listings_retain_source_columns(tables, tmp_path):
    rows = listing(1, description="kept", batch_date="2025-01-01"), listing(
        2, surface=10, dpe="G"
    )
    output_df = write_validated_listings(
        tables("listings", *rows), str(tmp_path)
    ).read()
    assert collect_sorted(
        output_df.filter("is_valid"), "description", "batch_date", "source_batch_date"
    ) == [("kept", date(2025, 3, 30), "2025-01-01")]
    assert collect_sorted(output_df.filter("NOT is_valid"), "dpe", "reason") == [
        ("G", "surface")
    ]


def test_parses_seismic_classes(tables):
    values_by_level = {
        2: ["2", '"2 (faible)"', '"  +2\\tzone"', '"02"'],
        5: ["9", '"9 (x)"', '"' + "9" * 400 + '"', "9" * 25, "9" * 60],
        0: [
            "-1",
            "3.0",
            "3e0",
            '"1.5"',
            '"3(x)"',
            '"zone 2"',
            '""',
            "true",
            "[4]",
            "null",
        ],
    }
    cases = [
        (text, level) for level, texts in values_by_level.items() for text in texts
    ]
    second_entry = '{"classement_sismique": 4}'
    bodies = (
        f'{{"data": [{{"classement_sismique": {text}}}, {second_entry}]}}'
        for text, _ in cases
    )
    parsed_df = risks.parse_responses(tables("risk_responses", *map(response, bodies)))
    assert [row.risque_sismique for row in parsed_df.collect()] == [
        level for _, level in cases
    ]


def test_classifies_response_outcomes(tables):
    # The error cases are intentionally malformed.
    bodies = {
        "ok": [
            '{"data": [{}]}',
            '{"data": [{"libelle_risque_long": 5, "x": 1, "x": 2}]}',
        ],
        "no_data": ["{}", '{"data": null}', '{"data": []}'],
        "error": [
            '{"data": [{}, null]}',
            '{"data": [{}, 5]}',
            '{"data": "[{}]"}',
            '{"data": {}}',
        ],
    }
    bodies["error"] += ['{"data": [{}]} x', '{"data": [{}', "<html>", "[]", "", None]
    bodies["error"] += [
        '{"data": [5, {}]}',
        '{"data": [[{}]]}',
        '{"data": ""}',
        '{"data": 0}',
    ]
    bodies["error"] += [
        '{"data": {"x": 1, "x": 2}}',
        '{"data": ["", {}]}',
        '{"data": "null"}',
    ]
    cases = [
        (response(body), outcome) for outcome, group in bodies.items() for body in group
    ]
    cases += [
        (response('{"data": [{}]}', status=status), "error") for status in (500, None)
    ]
    parsed_df = risks.parse_responses(
        tables("risk_responses", *(row for row, _ in cases))
    )
    assert [row.outcome for row in parsed_df.collect()] == [
        outcome for _, outcome in cases
    ]


def test_detects_risk_despite_duplicate_json_keys(tables):
    body = '{"data": [{"libelle_risque_long": "Inondation", "x": 1, "x": 2}]}'
    assert (
        risks.parse_responses(tables("risk_responses", response(body)))
        .first()
        .risque_inondation
    )


def test_selects_latest_usable_response_and_matches_labels_exactly(tables):
    def make_labelled_response(*labels):
        return response(
            json.dumps({"data": [{"libelle_risque_long": label} for label in labels]})
        )

    responses_df = tables(
        "risk_responses",
        make_labelled_response("Inondation"),
        make_labelled_response("inondation", "Inondation ", None, "Industriel"),
        response("{}"),
        response("{}", code_insee="2B"),
        response("{}", code_insee="2A"),
        response(None, code_insee="2A"),
    )
    selected_df = risks.select_best_responses(responses_df)
    assert risks.extract_risk_records(selected_df).collect() == [
        (at(0), COMMUNE, 2, False, True, 0)
    ]
    assert risks.collection_report(selected_df).collect() == [
        (at(0), 1, 2, 0, "2A, 2B")
    ]


def test_rate_extraction_applies_fallback_and_flags_inconsistent_rates(tables):
    cases = {
        "2.05 %": (False, 3.25, 5.25, True),
        "0": (False, 1.2, 3.2, True),
        "16.8": (False, 18.0, 20.0, True),
        "17": (False, 18.2, 20.2, False),
        "25": (True, 4.7, 6.7, True),
        "n/d": (True, 4.7, 6.7, True),
    }
    rates_df = rates.extract_rates_per_page(
        tables("rate_pages", *({"html": make_rate_page(cell)} for cell in cases))
    )
    actual_df = rates_df.select(
        "used_fallback", "taux_nominal_20ans", "taux_usure", "is_consistent"
    )
    assert actual_df.collect() == list(cases.values())


def test_strict_mode_writes_no_rates_if_one_is_inconsistent(tables, tmp_path):
    pages_df = tables(
        "rate_pages", {"html": make_rate_page("2")}, {"html": make_rate_page("17")}
    )
    with pytest.raises(DataQualityError, match="Page 2"):
        rates.write_rates(pages_df, str(tmp_path), strict=True)
    assert not any(tmp_path.iterdir())


@pytest.mark.whole_data
def test_published_messages_decode_to_their_source_records(spark, data_dir):
    expected = Counter()
    for topic, feed_df in zip(
        topics.FEED_TOPICS, Feeds.read(spark, data_dir).validated()
    ):
        for row in feed_df.drop("seq", "run_ts").collect():
            record = row.asDict()
            key = record.get("code_insee") or None
            expected[
                topic.name, key, json.dumps(record, default=str, sort_keys=True)
            ] += 1

    actual = Counter()
    for row in publish_feeds(spark, data_dir).collect():
        payload = json.loads(row.msg_value)
        actual[row.topic, row.msg_key, json.dumps(payload, sort_keys=True)] += 1
        assert row[3:] == (len(payload), *map(payload.get, row.__fields__[4:]))
    assert actual == expected


def test_publish_is_idempotent_and_preserves_partition_and_order_per_key(
    spark, tables, tmp_path
):
    rows = [listing(n, code_insee=str(n % 5)) for n in range(60)] + [
        listing(60, code_insee="")
    ]
    feeds = Feeds(
        tables("listings", *rows), tables("risk_feed"), tables("rate_feed", {})
    )
    broker = FolderBroker(spark, str(tmp_path))
    publish(feeds._replace(listings=feeds.listings.filter("seq < 30")), broker)
    assert publish(feeds, broker) == {"raw-listings": 61, "georisks": 0, "rates": 1}

    published_rows = topics.LISTINGS.decode(broker.read()).sort("msg_offset").collect()
    assert [row.id for row in published_rows] == [row["id"] for row in rows]
    assert published_rows[-1].msg_key is None
    assert len({(row.code_insee, row.msg_partition) for row in published_rows}) == 6
    assert len({row.msg_partition for row in published_rows}) > 1


def test_kafka_rows_share_a_spark_partition_only_when_ordering_is_required(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    messages_df = session.range(400).selectExpr(
        "elt(1 + int(id % 4), 'raw-listings', 'raw-listings', 'georisks', 'rates') AS topic",
        "if(id % 2 = 0, binary('75056'), NULL) AS msg_key",
        "binary('{}') AS msg_value",
        "id AS msg_offset",
    )
    sink_df = to_kafka_rows(messages_df).selectExpr(
        "topic", "key", "spark_partition_id() AS sender"
    )
    partition_counts = Counter(
        (row.topic, row.key is not None) for row in set(sink_df.collect())
    )
    assert partition_counts.pop(("raw-listings", False)) == 8
    assert list(partition_counts.values()) == [1, 1, 1]


def test_kafka_sink_options_merge_defaults_with_overrides(spark):
    assert KafkaBroker(
        spark, "broker.example:9092", {"kafka.retries": "5"}
    ).sink_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.retry.backoff.ms": "500",
    }


def test_kafka_row_conversion_and_source_options(spark, tables):
    messages_df = topics.LISTINGS.encode(
        tables("listings", listing(1, seq=9), listing(2, seq=3))
    )
    sink_rows = to_kafka_rows(messages_df).collect()
    assert [(row.key, json.loads(row.value)["id"][-1]) for row in sink_rows] == [
        (COMMUNE.encode(), "2"),
        (COMMUNE.encode(), "1"),
    ]

    base_schema = "key binary, value binary, topic string, partition int, offset long"
    source_row = (b"k", b"v", "rates", 1, 7, at(2.5).replace(tzinfo=UTC))
    converted_df = from_kafka_rows(
        tables.of(f"{base_schema}, timestamp timestamp", source_row)
    )
    assert converted_df.collect() == [("rates", 1, 7, at(2.5), b"k", b"v")]

    subscription = Subscription(["a", "b"], "team", "latest", limit=500)
    assert KafkaBroker(spark, "broker.example:9092").source_options(subscription) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "groupIdPrefix": "team",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
