"""Date and time expressions for `timestamp_ntz` columns.

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone and shift
times that fall in a daylight-saving gap. These expressions are independent of the time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    substring,
    to_timestamp_ntz,
    translate,
    trunc,
    unix_micros,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS
SECOND_MICROS = 1_000_000

_EPOCH = date(1970, 1, 1)
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_CLOCK = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def timestamp_literal(value: date) -> Column:
    """Create a `timestamp_ntz` literal from a naive datetime or a date (at midnight)."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_wall_time(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to `timestamp_ntz` in UTC."""
    seconds = unix_micros(timestamp).cast("decimal(18,0)") / SECOND_MICROS
    return timestamp_literal(_EPOCH) + make_dt_interval(secs=seconds)


def day_of(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return timestamp.cast("date")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = day_of(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week, as a date."""
    return trunc(day_of(timestamp), "week")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, for window range frames and exact differences."""
    seconds = (timestamp - timestamp_literal(_EPOCH)).cast("decimal(18,6)")
    return (seconds * SECOND_MICROS).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end`, in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def batch_id_of(run_time: Column) -> Column:
    """Format a run timestamp as a batch id (yyyyMMdd_HHmmss)."""
    return translate(substring(run_time.cast("string"), 1, 19), " -:", "_")


def batch_time(batch_id: Column) -> Column:
    """Parse the timestamp prefix of a batch id."""
    return to_timestamp_ntz(substring(batch_id, 1, 15), lit("yyyyMMdd_HHmmss"))


def strict_date(text: Column) -> Column:
    """Strictly parse a yyyy-MM-dd date; null if invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def strict_time(text: Column) -> Column:
    """Strictly parse yyyy-MM-ddTHH:mm:ss with up to six fractional digits; null if invalid."""
    return when(
        text.rlike(rf"\A{_ISO_DATE}T{_ISO_CLOCK}\z"), text.try_cast("timestamp_ntz")
    )
