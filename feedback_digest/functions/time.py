"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def utc_date(ts: Column, session_tz: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, session_tz))


def as_utc(value: dt.datetime) -> dt.datetime:
    """A naive datetime read as UTC becomes an aware one; aware values are converted."""
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def utc_timestamp_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for an instant given in UTC."""
    text = as_utc(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.expr(f"to_timestamp('{text}+00:00', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')")


def wall_clock_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding the UTC wall-clock time of ``value``."""
    text = as_utc(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def ntz_as_utc(ts_ntz: Column, session_tz: str) -> Column:
    """A wall-clock timestamp (no zone) read as UTC, as an instant comparable with TIMESTAMP."""
    return F.convert_timezone(F.lit("UTC"), F.lit(session_tz), ts_ntz).cast("timestamp")


def instant_as_utc_ntz(ts: Column, session_tz: str) -> Column:
    """The UTC wall-clock time of an instant, without zone."""
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))
