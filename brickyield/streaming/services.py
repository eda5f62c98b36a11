"""Registry of named streaming jobs, each connected to its live inputs."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from brickyield.schemas import TABLES
from brickyield.sources.brokers import Broker, Subscription
from brickyield.sources.tables import read_file_stream, read_table, table_path
from brickyield.sources.topics import FEED_TOPICS, LISTINGS, RATES, RISKS, Topic
from brickyield.streaming import alerts, consumers, landing, live_tables
from brickyield.streaming.lag import DEFAULT_LIMIT, DrainingConsumer
from brickyield.streaming.loading import StreamLoader
from brickyield.streaming.rate_join import join_hourly_rates
from brickyield.streaming.runner import StreamJob
from brickyield.streaming.scoring import PriceScorer
from brickyield.warehouse.tables import Warehouse


@dataclass(frozen=True)
class LiveInputs:
    """The sources available to a streaming job: topics, the data folder and the warehouse."""

    broker: Broker
    subscription: Subscription
    data_dir: str
    warehouse: Warehouse

    def subscription_to(self, *topics: Topic) -> Subscription:
        """Return a subscription to the given topics, or to all topics if none are given."""
        return replace(
            self.subscription, topics=[topic.name for topic in topics] or None
        )

    def messages(self, *topics: Topic) -> DataFrame:
        """Stream messages from the given topics, or from all topics if none are given."""
        return self.broker.subscribe(self.subscription_to(*topics))

    def listings(self) -> DataFrame:
        """Stream the files that the collectors add to the listings table."""
        path = table_path(self.data_dir, "listings")
        return read_file_stream(self.warehouse.spark, path, TABLES["listings"])

    def table(self, name: str) -> DataFrame:
        """Read the current snapshot of a table in the data folder."""
        return read_table(self.warehouse.spark, self.data_dir, name)


def _load(inputs: LiveInputs, job: StreamJob) -> None:
    facts = inputs.warehouse.table("fact_listings")
    StreamLoader(job, facts).run(inputs.messages(LISTINGS), inputs.table)


def _decode(inputs: LiveInputs, job: StreamJob) -> None:
    consumers.consume_listings(inputs.broker, inputs.subscription_to(LISTINGS), job)


def _drain(inputs: LiveInputs, job: StreamJob) -> None:
    consumer = DrainingConsumer(job, job.limit or DEFAULT_LIMIT)
    consumer.run(inputs.broker, inputs.subscription_to(*FEED_TOPICS))


def _join_rates(inputs: LiveInputs, job: StreamJob) -> None:
    join_hourly_rates(inputs.messages(LISTINGS), inputs.messages(RATES), job)


def _find_opportunities(inputs: LiveInputs, job: StreamJob) -> None:
    rent_levels = alerts.rent_levels(
        inputs.table("fact_listings"), inputs.table("dim_properties")
    )
    alerts.alert_on_opportunities(inputs.listings(), rent_levels, job)


def _score_prices(inputs: LiveInputs, job: StreamJob) -> None:
    scorer = PriceScorer(job, inputs.table("listings"), inputs.table("dim_location"))
    scorer.run(inputs.messages(LISTINGS))


SERVICES: dict[str, Callable[[LiveInputs, StreamJob], object]] = {
    "load": _load,
    "decode": _decode,
    "drain": _drain,
    "land": lambda inputs, job: landing.land(inputs.messages(*FEED_TOPICS), job),
    "dead-letters": lambda inputs, job: consumers.route_dead_letters(
        inputs.messages(), job
    ),
    "hourly-counts": lambda inputs, job: live_tables.maintain_hourly_counts(
        inputs.messages(LISTINGS), job
    ),
    "latest-risks": lambda inputs, job: live_tables.maintain_latest_risks(
        inputs.messages(RISKS), job
    ),
    "market-trends": lambda inputs, job: live_tables.maintain_market_trends(
        inputs.listings(), job
    ),
    "price-drops": lambda inputs, job: alerts.alert_on_price_drops(
        inputs.listings(), job
    ),
    "opportunities": _find_opportunities,
    "rate-join": _join_rates,
    "price-scoring": _score_prices,
}
