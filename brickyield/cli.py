"""Command-line interface.

Commands that take a ROOT share the same directory layout: `warehouse`, `batches`, `topics`,
`published`, `set_aside`, `current_listings` and `streams`.
"""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from brickyield.errors import DataQualityError
from brickyield.plans.feeds import Feeds
from brickyield.plans.file_enrichment import enrich_files
from brickyield.plans.hourly import RAW_TABLES, HourlyJob
from brickyield.plans.loading import load_results, results_or_fallback
from brickyield.plans.rates import latest_rate
from brickyield.registry import all_queries
from brickyield.session import build_session
from brickyield.sources.batch_folders import ENRICHED, LISTINGS, RATES, BatchFolders
from brickyield.sources.brokers import Broker, FolderBroker, KafkaBroker, Subscription
from brickyield.sources.database import FactDatabase
from brickyield.sources.tables import read_table, read_tables
from brickyield.streaming.runner import StreamJob
from brickyield.streaming.services import SERVICES, LiveInputs
from brickyield.warehouse import dimensions
from brickyield.warehouse.current_listings import (
    current_listings_table,
    upsert_listings,
)
from brickyield.warehouse.facts import reprice
from brickyield.warehouse.tables import SEEDED_TABLES, Warehouse, build_seed_data
from brickyield.warehouse.trends import rebuild_trends

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with 2 on usage errors (before Spark starts), 1 on data quality errors."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except DataQualityError as error:
        raise SystemExit(f"brickyield: {error}") from error


def _run_init(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse tables that are absent and insert their starting rows."""
    warehouse = _get_warehouse(spark, args)
    if args.seed_from:
        warehouse.seed(*read_tables(spark, args.seed_from, *SEEDED_TABLES))
    else:
        warehouse.seed(*build_seed_data(spark, date.today()))
    warehouse.create(args.database)


def _run_hourly(spark: SparkSession, args: Namespace) -> None:
    """Validate, publish, stage, enrich and load one run, a range of runs or all of them."""
    job = HourlyJob(spark, args.root, _get_broker(spark, args))
    input_dfs = read_tables(spark, args.data_dir, *RAW_TABLES)
    report_df = job.run(
        *input_dfs, args.run or args.first, args.run or args.last, args.strict
    )
    report_df.orderBy("run_ts").show()
    _get_warehouse(spark, args).create(args.database)


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich staged JSON files and write the results as JSON Lines."""
    paths = (args.listings, args.risks, args.rates, args.output)
    enrich_files(spark, *paths, multiline_rates=args.multiline_rates)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the results in the batch folders, or fallback figures for a batch that has none."""
    folders = BatchFolders(spark, f"{args.root}/batches")
    results_df = results_or_fallback(
        *folders.read(ENRICHED, LISTINGS, RATES, batch_id=args.batch)
    )
    load_results(
        results_df, _get_warehouse(spark, args).table("fact_listings"), folders
    )
    _get_warehouse(spark, args).create(args.database)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring rates, communes, homes, risks, market trends and current adverts up to date."""
    feeds = Feeds.read(spark, args.data_dir)
    warehouse = _get_warehouse(spark, args)
    dimensions.append_new_rate_days(warehouse.table("ref_taux"), feeds.rates)
    dimensions.insert_new_communes(warehouse.table("dim_location"), feeds.listings)
    dimensions.insert_new_properties(warehouse.table("dim_properties"), feeds.listings)
    dimensions.upsert_latest_risks(warehouse.table("ref_georisques"), feeds.risks)
    rebuild_trends(warehouse.table("agg_market_trends"), feeds.listings)
    listings_table = current_listings_table(spark, f"{args.root}/current_listings")
    upsert_listings(listings_table, feeds.listings)
    warehouse.create(args.database)


def _run_reprice(spark: SparkSession, args: Namespace) -> None:
    """Recompute the stored cashflows and scores at the loan rate received last."""
    warehouse = _get_warehouse(spark, args)
    rate_pct = latest_rate(read_table(spark, args.data_dir, "rate_feed"))
    scores_df = reprice(warehouse.table("fact_listings"), rate_pct)
    warehouse.create(args.database)
    scores_df.groupBy("previous_score", "score_investissement").count().show()


def _run_deliver(spark: SparkSession, args: Namespace) -> None:
    """Insert the facts that a SQL database lacks, in one transaction."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = FactDatabase(spark, args.jdbc_url, args.table, properties)
    inserted_count = database.load(
        _get_warehouse(spark, args).table("fact_listings").read()
    )
    print(f"Inserted {inserted_count} facts into {database.table}")


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job from where its consumer group stopped."""
    subscription = Subscription(group=args.group, start=args.start, limit=args.limit)
    inputs = LiveInputs(
        _get_broker(spark, args),
        subscription,
        args.data_dir,
        _get_warehouse(spark, args),
    )
    job_dir = f"{args.root}/streams/{args.job}/{args.group}"
    SERVICES[args.job](
        inputs, StreamJob(spark, job_dir, args.interval, args.limit, args.any_order)
    )
    print(f"Caught up; progress and output are in {job_dir}")


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables, and show or store its result."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, f"{args.root}/warehouse")


def _get_broker(spark: SparkSession, args: Namespace) -> Broker:
    if args.kafka:
        return KafkaBroker(spark, args.kafka, dict(args.kafka_option))
    return FolderBroker(spark, f"{args.root}/topics")


def _parse_kafka_option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return f"kafka.{name}", value


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("expected a number above 0")
    return int(text)


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "brickyield", description="Screen property listings as investments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *positionals: str) -> ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional, metavar=positional.upper())
        return subparser

    init = add_command("init", _run_init, "root")
    init.add_argument(
        "--seed-from", metavar="DATA_DIR", help="instead of the built-in rows"
    )

    hourly = add_command("hourly", _run_hourly, "data_dir", "root")
    hourly.add_argument(
        "--run", type=_parse_utc_datetime, help="the only run, such as 2025-03-03T14:00"
    )
    hourly.add_argument(
        "--first", type=_parse_utc_datetime, help="the first run of a range"
    )
    hourly.add_argument(
        "--last", type=_parse_utc_datetime, help="the last run of a range"
    )
    hourly.add_argument(
        "--strict", action="store_true", help="fail on inconsistent rates"
    )

    enrich = add_command("enrich", _enrich, "listings", "risks", "rates", "output")
    enrich.add_argument(
        "--multiline-rates", action="store_true", help="one rate object per file"
    )

    load = add_command("load", _load, "root")
    load.add_argument("--batch", default="", help="only this batch id")
    refresh = add_command("refresh", _run_refresh, "data_dir", "root")
    for warehouse_parser in (
        init,
        hourly,
        load,
        refresh,
        add_command("reprice", _run_reprice, "data_dir", "root"),
    ):
        warehouse_parser.add_argument(
            "--database", default="brickyield", help="name in Spark's catalog"
        )

    deliver = add_command("deliver", _run_deliver, "root", "jdbc_url")
    deliver.add_argument("--table", default="fact_listings")
    deliver.add_argument(
        "--properties", type=Path, help="JSON file of connection properties"
    )

    stream = add_command("stream", _run_stream, "data_dir", "root")
    stream.add_argument(
        "job", choices=SERVICES, metavar="JOB", help="one of %(choices)s"
    )
    stream.add_argument("--group", default="default", help="a new group starts afresh")
    stream.add_argument("--start", choices=("earliest", "latest"), default="earliest")
    stream.add_argument(
        "--limit", type=_parse_positive_int, help="most messages or rows per increment"
    )
    stream.add_argument(
        "--any-order", action="store_true", help="accept backfilled rows"
    )
    stream.add_argument(
        "--interval", help="keep running at this pace, such as '1 hour'"
    )
    for broker_parser in (hourly, stream):
        broker_parser.add_argument(
            "--kafka", metavar="SERVERS", help="instead of ROOT/topics"
        )
        broker_parser.add_argument(
            "--kafka-option",
            type=_parse_kafka_option,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a setting of Kafka's client, such as retries=5",
        )

    query = add_command("query", _run_query, "data_dir")
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("--output", help="new folder for the result, as Parquet")
    return parser
