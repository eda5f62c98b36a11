"""Lookup, anti and as-of joins for large tables.

Nothing in the library forces a broadcast: Spark broadcasts a side only when its size is under
`spark.sql.autoBroadcastJoinThreshold`, and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, least, sequence

from brickyield.functions.times import day_of
from brickyield.sources.scratch import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` with a lookup table aggregated from a large table.

    The lookup table is materialized first so that Spark plans with its actual size and, if it is
    small, avoids shuffling `df`. Otherwise both sides are plain shuffles, the only plan shape in
    which adaptive query execution splits a skewed join key.
    """
    return df.join(materialize(lookup_df), list(keys), how)


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`. Assumes `df` is unique by key.

    A direct anti join can only broadcast the existing side, so every small load would shuffle
    the whole table. A semi join on the incoming keys lets Spark broadcast those instead.
    """
    matched_keys = existing_df.select(*keys).join(
        df.select(*keys), list(keys), "left_semi"
    )
    return df.join(matched_keys, list(keys), "left_anti")


def as_of_join(
    df: DataFrame, history: DataFrame, event_time: Column, since: str
) -> DataFrame:
    """Join each row to the `history` record valid at `event_time`, or nulls before the first one.

    The history has one record per non-null `since` value, a date or run timestamp, so its size
    is bounded by the time span covered. Records are exploded to one row per day they cover,
    which turns the range join into an equi-join on the day.
    """
    valid_from = col(since)
    valid_to = col("_until")
    intervals = history.withColumn("_until", lead(since).over(Window.orderBy(since)))
    covered_days = sequence(day_of(valid_from), day_of(coalesce(valid_to, valid_from)))
    daily_history = intervals.withColumn("_day", explode(covered_days))

    last_day = history.agg(F.max(day_of(valid_from))).scalar()
    probe_df = df.withColumn("_probe_day", least(day_of(event_time), last_day))
    is_effective = (valid_from <= event_time) & (
        valid_to.isNull() | (event_time < valid_to)
    )
    joined = probe_df.join(
        daily_history, (col("_probe_day") == col("_day")) & is_effective, "left"
    )
    return joined.drop("_probe_day", "_day", "_until")
