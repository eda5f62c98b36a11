"""Topic definitions and message serialization."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    pmod,
    struct,
    to_json,
    try_validate_utf8,
)
from pyspark.sql.types import StructType

from brickyield import schemas
from brickyield.operators.json_records import decode_valid_records

MESSAGE_ORDER = ("msg_offset", "msg_partition")
LOG_ORDER = (*MESSAGE_ORDER, "topic")


@dataclass(frozen=True)
class Topic:
    """A topic whose values are UTF-8 JSON objects.

    Attributes:
        required: Fields that a record must have to be valid.
        key: Field used as the message key, if any.
    """

    name: str
    schema: StructType
    required: tuple[str, ...]
    key: str | None = None
    partitions: int = 1

    def encode(self, feed_df: DataFrame) -> DataFrame:
        """Serialize feed rows, which must include `seq` and `run_ts`, as messages.

        Messages are hash-partitioned by key and use `seq` as the offset, which preserves
        per-key ordering without a shuffle.
        """
        key = nullif(col(self.key), lit("")) if self.key else lit(None)
        value = to_json(struct(*self.schema.names), {"ignoreNullFields": "false"})
        return feed_df.select(
            lit(self.name).alias("topic"),
            pmod(F.hash(key), self.partitions).alias("msg_partition"),
            col("seq").alias("msg_offset"),
            col("run_ts").alias("sent_at"),
            key.cast("binary").alias("msg_key"),
            value.cast("binary").alias("msg_value"),
        )

    def decode(self, messages_df: DataFrame, *fields: str) -> DataFrame:
        """Decode this topic's messages, dropping malformed ones.

        `msg_value` is replaced by the requested fields, or by all fields if none are given.
        """
        schema = schemas.only(self.schema, *fields) if fields else self.schema
        return _decode_messages(messages_df.filter(col("topic") == self.name), schema)


LISTINGS = Topic(
    "raw-listings", schemas.LISTING, ("id", "code_insee", "price"), "code_insee", 3
)
RISKS = Topic("georisks", schemas.RISK, ("code_insee",), "code_insee")
RATES = Topic("rates", schemas.RATE, ("taux_nominal_20ans",))
FEED_TOPICS = (LISTINGS, RISKS, RATES)
FEED_TOPIC_NAMES = tuple(topic.name for topic in FEED_TOPICS)


def decode_feeds(messages_df: DataFrame) -> DataFrame:
    """Decode all three feeds in one pass with a merged schema, dropping malformed messages."""
    field_types = {
        field.name: field.dataType for topic in FEED_TOPICS for field in topic.schema
    }
    feed_messages_df = messages_df.filter(col("topic").isin(*FEED_TOPIC_NAMES))
    return _decode_messages(feed_messages_df, schemas.build_schema(**field_types))


def decode_utf8(payload: Column) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def _decode_messages(df: DataFrame, schema: StructType) -> DataFrame:
    return decode_valid_records(df, decode_utf8(col("msg_value")), schema).drop(
        "msg_value"
    )
