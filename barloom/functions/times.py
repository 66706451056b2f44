"""Column expressions for UTC timestamps and exchange local time.

Timestamps are stored as ``timestamp_ntz`` in UTC. This module avoids ``date_format``, ``date_trunc`` and
``timestampdiff`` because they convert through the session time zone, which shifts values at DST transitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    expr,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    lpad,
    make_dt_interval,
    next_day,
    pmod,
    regexp_extract,
    rpad,
    sequence,
    substring,
    timestamp_add,
    timestamp_seconds,
    to_date,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from barloom.params import HOURLY

EXCHANGE_TIMEZONE = "America/New_York"
# Half-open [start, end) ranges for the trading session and the wider market hours accepted by quality checks.
TRADING_SESSION = (timedelta(hours=9, minutes=30), timedelta(hours=16, minutes=1))
MARKET_HOURS = (timedelta(hours=9), timedelta(hours=17))

_EPOCH = datetime(1970, 1, 1)
_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def instant(moment: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def days(num_days: int | Column) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def parse_stamp(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.ffffff][Z|+HH:MM]' to UTC. A missing offset means UTC; invalid input returns null."""
    local_ts = regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    utc_offset_minutes = (
        when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    )
    return local_ts - make_dt_interval(mins=utc_offset_minutes)


def utc_instant(zoned_ts: Column) -> Column:
    """Convert a time-zone-aware ``timestamp``, such as a file modification time, to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(zoned_ts), instant(_EPOCH))


def exchange_time(ts: Column) -> Column:
    """Convert a UTC timestamp to exchange local time."""
    return timestamp_add("SECOND", _exchange_seconds(ts) - _unix_seconds(ts), ts)


def in_session(ts: Column) -> Column:
    """Check whether a timestamp is between 09:30:00 and 16:00:59 exchange time, inclusive, on any day."""
    return _in_exchange_time_range(ts, *TRADING_SESSION)


def outside_market_hours(ts: Column) -> Column:
    """Check whether a timestamp is before 09:00 or at or after 17:00 exchange time."""
    return ~_in_exchange_time_range(ts, *MARKET_HOURS)


def next_bar_time(ts: Column, interval: Column) -> Column:
    """Return the next bar's expected time: an hour later for hourly bars, else ``ts``. Ignores the trading calendar."""
    return when(interval == HOURLY, ts + make_dt_interval(hours=lit(1))).otherwise(ts)


def hour_start(ts: Column | str) -> Column:
    """Truncate a UTC timestamp to the hour."""
    return to_date(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def following_sunday(ts: Column | str) -> Column:
    """Return the date of the first Sunday 00:00 UTC strictly after the timestamp."""
    return next_day(to_date(ts), "Sunday")


def sundays_covering(first_ts: str, last_ts: str, lookback_days: int) -> Column:
    """Return the Sundays whose [start, end) lookback window contains both timestamps, or null if there are none."""
    earliest = following_sunday(last_ts)
    latest = date_add(to_date(first_ts), lookback_days)
    return when(earliest <= latest, sequence(earliest, latest, expr("INTERVAL 7 DAYS")))


def exchange_stamp(ts: Column) -> Column:
    """Format a timestamp losslessly in exchange time, e.g. '2025-03-18 14:30:00-04:00', with microseconds if nonzero."""
    text = exchange_time(ts).cast("string")
    return concat(
        when(text.contains("."), rpad(text, 26, "0")).otherwise(text),
        _exchange_offset(ts),
    )


def exchange_iso(ts: Column) -> Column:
    """Format a timestamp as ISO 8601 in exchange time, truncated to seconds, e.g. '2025-03-18T14:30:00-04:00'."""
    truncated_text = substring(exchange_time(ts).cast("string"), 1, 19)
    return concat(translate(truncated_text, " ", "T"), _exchange_offset(ts))


def _unix_seconds(ts: Column) -> Column:
    """Return Unix epoch seconds. Counting from year 1 keeps the difference positive, so the cast rounds down."""
    return (ts - instant(datetime.min)).cast("long") - int(
        (_EPOCH - datetime.min).total_seconds()
    )


def _exchange_seconds(ts: Column) -> Column:
    """Return epoch seconds shifted to exchange local time.

    Avoids ``convert_timezone``, which is many times slower because it reparses both zone names for every row.
    """
    return unix_seconds(
        from_utc_timestamp(timestamp_seconds(_unix_seconds(ts)), EXCHANGE_TIMEZONE)
    )


def _in_exchange_time_range(ts: Column, start: timedelta, end: timedelta) -> Column:
    return (
        pmod(_exchange_seconds(ts) - start.seconds, lit(24 * 3600))
        < (end - start).seconds
    )


def _exchange_offset(ts: Column) -> Column:
    offset_seconds = _exchange_seconds(ts) - _unix_seconds(ts)
    hours = floor(F.abs(offset_seconds) / 3600)
    minutes = floor(F.abs(offset_seconds) / 60) % 60
    padded_parts = [lpad(part.cast("string"), 2, "0") for part in (hours, minutes)]
    return concat(
        when(offset_seconds < 0, "-").otherwise("+"), concat_ws(":", *padded_parts)
    )
