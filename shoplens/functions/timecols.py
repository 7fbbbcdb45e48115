"""UTC time arithmetic on epoch milliseconds.

Days, hours, minutes and panes are cut from epoch milliseconds rather than
with session-zone functions, so a job gives the same buckets whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.columns import int_div

MS_SECOND = 1_000
MS_MINUTE = 60_000
MS_HOUR = 3_600_000
MS_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts) -> Column:
    return F.unix_millis(_col(ts))


def floor_ms(ms, unit_ms: int) -> Column:
    """Largest multiple of ``unit_ms`` not above ``ms`` (exact, also below 0)."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(unit_ms))


def truncate_ts(ts, unit_ms: int) -> Column:
    """Timestamp truncated to a UTC unit given in milliseconds."""
    return F.timestamp_millis(floor_ms(epoch_ms(ts), unit_ms))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(int_div(floor_ms(epoch_ms(ts), MS_DAY), F.lit(MS_DAY)).cast("int"))


def utc_hh_mm(ts) -> Column:
    """``HH:mm`` of a timestamp in UTC."""
    ms = epoch_ms(ts)
    hours = F.pmod(int_div(floor_ms(ms, MS_HOUR), F.lit(MS_HOUR)), F.lit(24))
    minutes = F.pmod(int_div(floor_ms(ms, MS_MINUTE), F.lit(MS_MINUTE)), F.lit(60))
    return F.format_string("%02d:%02d", hours, minutes)


def parse_utc_seconds(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp (null if malformed)."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")),
                              F.lit("yyyy-MM-dd HH:mm:ss Z"))


def date_text(d) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(d), "yyyy-MM-dd")
