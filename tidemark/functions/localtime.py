"""Time-zone aware columns for the operating window and log rendering.

Inputs are UTC wall-clock ``TIMESTAMP_NTZ`` values.  ``convert_timezone``
turns them into local wall-clock values, and all arithmetic below is done on
those wall-clock values, so a daylight-saving change inside a wait is ignored,
as the hourly sync loop does when it sleeps until the next opening.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operating window of the mirror job: local hours [07:00, 19:00), every day.
DEFAULT_ZONE = "America/Sao_Paulo"
WINDOW_START_HOUR = 7
WINDOW_END_HOUR = 19


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local(ts: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) of a UTC wall-clock value."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` of two wall-clock values in microseconds as BIGINT.

    ``timestamp_diff`` would read both in the session's time zone, and be an hour off where
    that zone changes its clocks.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as DOUBLE, microseconds kept."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def in_window(local_ts: str | Column, start: int = WINDOW_START_HOUR,
              end: int = WINDOW_END_HOUR) -> Column:
    """True when the local time of day lies in ``[start:00, end:00)``."""
    h = F.hour(_col(local_ts))
    return (h >= F.lit(start)) & (h < F.lit(end))


def next_open(local_ts: str | Column, start: int = WINDOW_START_HOUR,
              end: int = WINDOW_END_HOUR) -> Column:
    """Next window opening as local wall-clock time; the value itself inside the window."""
    lt = _col(local_ts)
    day = F.to_date(lt)
    opening_today = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(start), F.lit(0), F.lit(0)
    )
    tomorrow = F.date_add(day, 1)
    opening_tomorrow = F.make_timestamp_ntz(
        F.year(tomorrow), F.month(tomorrow), F.dayofmonth(tomorrow), F.lit(start), F.lit(0), F.lit(0)
    )
    h = F.hour(lt)
    return (
        F.when(h < F.lit(start), opening_today)
        .when(h >= F.lit(end), opening_tomorrow)
        .otherwise(lt)
    )


def with_operating_window(df, ts: str = "run_ts", zone: str = DEFAULT_ZONE,
                          start: int = WINDOW_START_HOUR, end: int = WINDOW_END_HOUR):
    """Add ``local_ts``, ``in_window``, ``next_open`` and ``wait_seconds`` for a UTC column."""
    out = df.withColumn("local_ts", to_local(ts, zone))
    out = out.withColumns({
        "in_window": in_window("local_ts", start, end),
        "next_open": next_open("local_ts", start, end),
    })
    return out.withColumn("wait_seconds", seconds_between("local_ts", "next_open"))


def iso_local_text(ts: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """ISO-8601 text of a UTC instant in ``zone`` with its offset.

    ``YYYY-MM-DDTHH:MM:SS``, then ``.ffffff`` only when the microseconds are not
    zero, then ``+HH:MM``/``-HH:MM``.  The text comes from a cast and the offset is local
    minus UTC, because ``date_format`` works in the session's zone, which may skip the hour.
    """
    utc = _col(ts)
    local = to_local(utc, zone)
    text = local.cast("string")  # a fraction's trailing zeros are left out
    frac = F.substring(text, 21, 6)
    offset_min = (micros_between(utc, local) / 60_000_000).cast("int")
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(offset_min)
    offset = F.concat(
        sign,
        F.lpad((a / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((a % 60).cast("int").cast("string"), 2, "0"),
    )
    return F.concat(
        F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8),
        F.when(frac != F.lit(""), F.concat(F.lit("."), F.rpad(frac, 6, "0"))).otherwise(F.lit("")),
        offset,
    )


def with_local_time(df, ts: str = "run_ts", zone: str = DEFAULT_ZONE, fmt: str | None = None,
                    out: str = "local_text"):
    """Add the local rendering of ``ts``: ISO-8601 with offset, or ``fmt`` if given.

    With ``fmt``, times in an hour that the session's own zone skips come out an hour late.
    """
    if fmt is None:
        return df.withColumn(out, iso_local_text(ts, zone))
    return df.withColumn(out, F.date_format(to_local(ts, zone), fmt))


def next_run(ts: str | Column, zone: str = DEFAULT_ZONE, start: int = WINDOW_START_HOUR,
             end: int = WINDOW_END_HOUR) -> Column:
    """First hourly run at or after a UTC wall-clock value, in UTC.

    Runs start at every full local hour of the operating window ``[start:00, end:00)``.
    """
    local = to_local(ts, zone)
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    to_hour = F.pmod(-micros_between(epoch, local), F.lit(3_600_000_000)) / F.lit(1_000_000)
    full = local + F.make_dt_interval(secs=to_hour.cast("decimal(18,6)"))
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), next_open(full, start, end))
