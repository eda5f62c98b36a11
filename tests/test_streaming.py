"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

import os
from dataclasses import replace
from datetime import date

import pytest

from brickyield.schemas import TABLES
from brickyield.sources.batch_folders import BatchFolders
from brickyield.sources.brokers import FolderBroker, Subscription
from brickyield.sources.files import Folder
from brickyield.sources.stored import ParquetTable, VersionedTable
from brickyield.sources.tables import read_file_stream
from brickyield.streaming import alerts, consumers, landing, live_tables
from brickyield.streaming.lag import DrainingConsumer
from brickyield.streaming.loading import StreamLoader
from brickyield.streaming.rate_join import join_hourly_rates
from brickyield.streaming.replay import replay
from brickyield.streaming.runner import StreamJob
from brickyield.streaming.scoring import PriceScorer
from brickyield.warehouse.tables import Warehouse
from tests.builders import COMMUNE, at, listing, make_message, collect_sorted, make_uuid
from tests.faults import stopped_after

LISTINGS = "raw-listings"
RISKS = "georisks"
RATES = "rates"


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(spark, str(tmp_path / "job"))


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"))


@pytest.fixture
def send(broker, tables):
    return lambda *messages: broker.publish(tables("topic_messages", *messages))


@pytest.fixture
def messages(broker):
    return broker.subscribe(Subscription())


@pytest.fixture
def deliver(spark, tables, tmp_path):
    feed = Folder(spark, f"{tmp_path}/feed")
    return lambda *rows: feed.add_subfolder(tables("listings", *rows).write.parquet)


@pytest.fixture
def listings(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    return read_file_stream(spark, str(tmp_path / "feed"), TABLES["listings"])


def reverse_file_times(folder) -> None:
    files = sorted(folder.rglob("*.parquet"), key=lambda path: path.stat().st_mtime_ns)
    for index, path in enumerate(files):
        os.utime(path, (path.stat().st_mtime - 600 * index,) * 2)


def test_replay_delivers_every_row_in_order(spark):
    batches = []
    stream, job = replay(spark.range(500).repartition(5), "id")
    job.for_each_increment(
        stream,
        lambda batch_df, _: batches.append(collect_sorted(batch_df, "id")),
        ["id"],
    )
    assert len(batches) == 3
    assert sum(batches, []) == list(range(500))


def test_job_with_trigger_interval_keeps_polling_for_new_data(
    spark, tmp_path, deliver, listings
):
    processed_seqs = []

    def process_batch(batch_df, batch_number):
        processed_seqs.extend(collect_sorted(batch_df, "seq"))
        if batch_number == 1:
            raise RuntimeError("seen enough")
        deliver(listing(2, seq=2))

    deliver(listing(1))
    job = StreamJob(spark, str(tmp_path / "job"), "1 second")
    with pytest.raises(Exception, match="seen enough"):
        job.for_each_increment(listings, process_batch, ["seq"])
    assert processed_seqs == [1, 2]


def test_alerts_do_not_depend_on_file_modification_times(
    deliver, listings, job, tables, tmp_path
):
    for seq, price in enumerate([1e5, 9e4]):
        deliver(listing(1, seq=seq, price=price))
    reverse_file_times(tmp_path / "feed")
    price_drops = alerts.alert_on_price_drops(listings, replace(job, limit=1))
    assert collect_sorted(price_drops, "seq", "first_price") == [(1, 1e5)]

    rent_levels = tables.of("code_insee string, rent_per_m2 double", (COMMUNE, 20.0))
    other_job = replace(job, folder=f"{job.folder}/other", limit=1)
    assert collect_sorted(
        alerts.alert_on_opportunities(listings, rent_levels, other_job), "seq"
    ) == [0]


def test_loaded_facts_do_not_depend_on_file_modification_times(
    send, messages, job, tables, tmp_path
):
    facts = Warehouse(job.spark, str(tmp_path / "warehouse")).table("fact_listings")
    for offset, price in enumerate([1e5, 9e4]):
        send(make_message(LISTINGS, offset, listing(1, price=price)))
    reverse_file_times(tmp_path / "topics")
    StreamLoader(replace(job, limit=1), facts).run(messages, tables)
    assert collect_sorted(facts.read(), "prix_acquisition") == [1e5]


def test_out_of_order_row_fails_job_unless_allowed(deliver, listings, job):
    def process_batch(batch_df, _):
        processed_seqs.extend(collect_sorted(batch_df, "seq"))

    def run(job):
        job.for_each_increment(listings, process_batch, ["seq"], rising_within=[])

    processed_seqs = []
    deliver(listing(1, seq=5))
    run(job)
    deliver(listing(1, seq=4))
    with pytest.raises(Exception, match="seq 4 arrived after 5"):
        run(job)
    run(replace(job, any_order=True))
    assert processed_seqs == [5, 4]


def test_draining_consumer_counts_messages_and_resumes_mid_backlog(broker, send, job):
    def drain(limit):
        consumer = DrainingConsumer(job, limit)
        return consumer, consumer.run(broker, Subscription([LISTINGS, RATES, RISKS]))

    send(
        *(make_message(LISTINGS, offset, None) for offset in (1, 5, 9)),
        make_message("stray", 2, {}),
    )
    send(make_message(RATES, 5, b"{"), make_message(RATES, 7, {}))
    with stopped_after(VersionedTable, "commit", 3):
        drain(limit=2)
    send(make_message(LISTINGS, 0, {}, msg_partition=1))
    consumer, counts = drain(limit=100)

    assert counts == {LISTINGS: 4, RATES: 2, RISKS: 0}
    assert collect_sorted(consumer.messages.read(), "msg_offset") == [0, 1, 5, 5, 7, 9]
    assert sorted(consumer.progress.read().collect()) == [
        *[(1, RATES, 0, 1, 5, 1), (1, LISTINGS, 0, 1, 1, 2)],
        *[(2, RATES, 0, 1, 7, 0), (2, LISTINGS, 0, 1, 5, 1)],
        *[(3, RATES, 0, 0, 7, 0), (3, LISTINGS, 0, 1, 9, 0)],
        *[(4, RATES, 0, 0, 7, 0), (4, LISTINGS, 0, 0, 9, 0), (4, LISTINGS, 1, 1, 0, 0)],
    ]


def test_consumer_groups_and_starting_offsets(broker, send, job):
    def consume(topics=(LISTINGS,), **options):
        consumed = consumers.consume_listings(
            broker, Subscription(topics, **options), job
        )
        return collect_sorted(consumed, "msg_offset")

    send(
        *(make_message(LISTINGS, offset, listing(1)) for offset in (1, 2)),
        make_message(RATES, 1, {}),
    )
    assert consume(limit=1) == [1, 2]
    assert consume(group="newcomer", start="latest") == []

    send(
        make_message(LISTINGS, 3, listing(3)),
        make_message(LISTINGS, 0, listing(4), msg_partition=1),
    )
    assert consume(limit=1) == [0, 1, 2, 3]
    assert consume(group="newcomer", start="latest") == [0, 3]
    assert consume(group="replaying") == [0, 1, 2, 3]
    assert consume([RATES], group="elsewhere") == []


def test_messages_are_forwarded_or_dead_lettered_with_raw_payload(send, messages, job):
    # All but the first two payloads are intentionally malformed.
    payloads = [
        listing(1),
        {"id": "", "code_insee": "", "price": -1},
        b"",
        b"\xc9{}",
        b"[]",
    ]
    payloads += [listing(1, price="1"), listing(1, code_insee=75056)]
    send(
        *(
            make_message(LISTINGS, n, payload, msg_key=b"\xff")
            for n, payload in enumerate(payloads)
        )
    )
    consumers.route_dead_letters(messages, job)
    send(make_message("stray/é", 9, {}))
    valid_df, dead_letter_df = consumers.route_dead_letters(messages, job)

    assert collect_sorted(valid_df, "msg_offset") == [0, 1]
    assert [
        reason for _, reason in collect_sorted(dead_letter_df, "msg_offset", "reason")
    ] == [
        "no_value",
        "not_utf8",
        "not_object",
        "missing_field",
        "missing_field",
        "unknown_topic",
    ]
    assert collect_sorted(
        dead_letter_df.filter("msg_offset = 3"), "msg_key", "msg_value"
    ) == [(b"\xff", b"\xc9{}")]


def test_landing_is_idempotent_on_retry(send, messages, job, tmp_path):
    send(
        make_message(LISTINGS, 1, listing(1)),
        make_message(RATES, 1, {}),
        make_message(RATES, 2, {}),
    )
    with stopped_after(BatchFolders, "write"):
        landing.land(messages, job)
    send(
        make_message(RATES, 3, {"taux_nominal_20ans": 2}, sent_at=at(-9)),
        make_message(RISKS, 1, b"{"),
    )
    landed = landing.read_landed_records(landing.land(messages, job))

    assert collect_sorted(landed, "topic", "msg_offset") == [(RATES, 3), (LISTINGS, 1)]
    feeds = sorted(path.name for path in tmp_path.glob("job/batches/*/feed=*"))
    assert feeds == ["feed=listings", "feed=rates", "feed=rates"]


def test_late_message_is_counted_once_in_its_event_time_hour(send, messages, job):
    send(
        *(
            make_message(LISTINGS, hour, listing(1), sent_at=at(hour))
            for hour in (2, 900)
        )
    )
    with stopped_after(VersionedTable, "commit"):
        live_tables.maintain_hourly_counts(messages, job)
    send(make_message(LISTINGS, 901, listing(1, price=1e5), sent_at=at(2.5)))
    counts = live_tables.maintain_hourly_counts(messages, job)
    assert counts.sort("hour_start").collect() == [(at(2), 2, 1.5e5), (at(900), 1, 2e5)]


def test_latest_risk_message_overwrites_all_fields(send, messages, job):
    flood_risk = {"risque_inondation": True, "risque_sismique": 3}
    send(
        *(
            make_message(RISKS, n, flood_risk | {"code_insee": code})
            for n, code in enumerate("ab")
        )
    )
    with stopped_after(VersionedTable, "commit"):
        live_tables.maintain_latest_risks(messages, job)
    send(
        make_message(RISKS, 7, {"code_insee": "a"}, sent_at=at(-5)),
        make_message(RISKS, 8, flood_risk),
    )
    risks = (
        live_tables.maintain_latest_risks(messages, job).sort("code_insee").collect()
    )
    assert risks == [("a", False, False, 0, 7, 2), ("b", True, False, 3, 1, 1)]


@pytest.mark.parametrize("commits", [1, 2])
def test_redelivered_records_are_deduplicated(deliver, listings, job, commits):
    group_fields = {"ville": "Ici", "batch_date": "2025-03-01"}
    deliver(listing(1, **group_fields), listing(1, **group_fields))
    with stopped_after(VersionedTable, "commit", commits):
        live_tables.maintain_market_trends(listings, job)
    deliver(
        listing(1, seq=8, run_ts=at(999), **group_fields),
        listing(1, seq=9, price=1e5, **group_fields),
    )
    trends = live_tables.maintain_market_trends(listings, job)
    assert trends.collect() == [("Ici", date(2025, 3, 1), 3000.0, 2)]


def test_opportunity_alert_fires_once_per_listing(deliver, listings, job, tables):
    rent_levels = tables.of("code_insee string, rent_per_m2 double", (COMMUNE, 20.0))
    deliver(listing(1), listing(1, price=1e5), listing(1, price=9e4))
    with stopped_after(VersionedTable, "commit"):
        alerts.alert_on_opportunities(listings, rent_levels, job)
    deliver(listing(1, seq=8, price=8e4), listing(2, seq=9, price=8e4))
    assert collect_sorted(
        alerts.alert_on_opportunities(listings, rent_levels, job), "seq"
    ) == [2, 9]


@pytest.mark.parametrize("commits", [1, 2])
def test_price_history_is_restored_after_restart(deliver, listings, job, commits):
    prices = [100.0, 96.0, 95.0, 120.0, 95.0, 90.0, 90.0]
    rows = [listing(1, seq=seq, price=price) for seq, price in enumerate(prices)]
    deliver(*rows[:4])
    with stopped_after(VersionedTable, "commit", commits):
        alerts.alert_on_price_drops(listings, job)
    deliver(*rows[4:])
    price_drops = alerts.alert_on_price_drops(listings, job)
    assert collect_sorted(price_drops, "seq", "first_price", "previous_low") == [
        (2, 100, 96),
        (5, 100, 95),
    ]


@pytest.mark.parametrize("commits", [1, 2])
def test_late_rate_updates_joined_rows_for_its_hour(broker, send, job, commits):
    def run():
        streams = (
            broker.subscribe(Subscription([topic])) for topic in (LISTINGS, RATES)
        )
        return join_hourly_rates(*streams, job)

    def make_rate(offset, hour, pct):
        return make_message(
            RATES, offset, {"taux_nominal_20ans": pct}, sent_at=at(hour)
        )

    send(
        *(
            make_message(LISTINGS, hour, listing(1), sent_at=at(hour))
            for hour in (1, 2)
        ),
        make_rate(1, 3, 3),
    )
    assert collect_sorted(run(), "taux_nominal_20ans") == [4.5, 4.5]
    send(make_rate(2, 2.9, 9), make_rate(3, 2.1, 0), make_rate(4, 2, None))
    with stopped_after(VersionedTable, "commit", commits):
        run()
    send(make_message(LISTINGS, 3, listing(1), sent_at=at(3.5)))
    joined_rows = collect_sorted(
        run(), "msg_offset", "rate_offset", "taux_nominal_20ans"
    )
    assert joined_rows == [(1, None, 4.5), (2, 3, 0.0), (3, 1, 3.0)]


@pytest.mark.parametrize(
    "stop", [(VersionedTable, "commit", 2), (ParquetTable, "insert_new", 1)]
)
def test_loader_inserts_each_id_exactly_once(
    spark, send, messages, job, tables, tmp_path, stop
):
    facts = Warehouse(spark, str(tmp_path / "warehouse")).table("fact_listings")
    lookups = {
        "rate_feed": tables("rate_feed", {"run_ts": at(2), "taux_nominal_20ans": 4.7}),
        "ref_georisques": tables(
            "ref_georisques", {"code_insee": COMMUNE, "risque_sismique": 3}
        ),
    }
    payloads = [b"{", listing(1, surface=5), listing(1, code_insee=None), listing(1)]
    send(
        *(
            make_message(LISTINGS, offset, payload)
            for offset, payload in enumerate(payloads)
        )
    )
    with stopped_after(*stop):
        StreamLoader(job, facts).run(messages, lookups.get)
    send(*(make_message(LISTINGS, 10 + n, listing(n), sent_at=at(2.5)) for n in (1, 2)))
    loader = StreamLoader(job, facts)
    loader.run(messages, lookups.get)

    assert collect_sorted(facts.read(), "listing_id", "cashflow", "date_creation") == [
        (make_uuid(1), -581.97, at(0)),
        (make_uuid(2), -603.66, at(2)),
    ]
    reasons = collect_sorted(loader.set_aside.read(), "reason")
    assert reasons == ["missing_code_insee", "surface", "unreadable"]
    assert collect_sorted(loader.enriched.read(), "risque_sismique") == [3, 3, 3]


def test_scorer_reuses_model_until_retraining_threshold(send, messages, job, tables):
    def run():
        history = tables("listings", *(listing(n, price=2e5 + n) for n in range(30)))
        scorer = PriceScorer(job, history, tables("dim_location"))
        scorer.run(messages)
        return scorer

    high_price_fields = {"code_insee": "dear", "price": 6e5}
    send(make_message(LISTINGS, 0, listing(0, price=1e5)))
    with stopped_after(VersionedTable, "commit"):
        run()
    send(
        *(
            make_message(LISTINGS, n, listing(n, **high_price_fields))
            for n in range(1, 30)
        )
    )
    run()
    send(make_message(LISTINGS, 30, listing(30, code_insee="dear")))
    scorer = run()

    assert collect_sorted(scorer.scores.read(), "model_version") == [0] * 30 + [2]
    assert collect_sorted(scorer.alerts(), "msg_offset") == [0, 30]
