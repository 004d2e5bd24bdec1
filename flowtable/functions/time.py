"""Event-time helpers: epoch milliseconds to instants, windows by epoch arithmetic,
and rendering an instant in a named zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds (bigint) to a UTC instant with millisecond precision."""
    return F.timestamp_millis(ms)


def ts_to_ms(ts: Column) -> Column:
    """Instant to epoch milliseconds, rounded down."""
    return F.unix_millis(ts)


def floor_to(ms: Column, step_ms: int, offset_ms: int = 0) -> Column:
    """Largest ``offset + k * step`` that is <= ``ms`` (epoch-aligned window start)."""
    shifted = ms - F.lit(offset_ms)
    return shifted - F.pmod(shifted, F.lit(step_ms)) + F.lit(offset_ms)


def local_text(spark: SparkSession, ts: Column, zone: str, pattern: str) -> Column:
    """Render instant ``ts`` as wall-clock text in ``zone`` (zone rules of that instant).

    The instant is first written as wall-clock time of the session zone and then moved to
    ``zone``, so the result does not depend on the session's own time zone.
    """
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    wall = F.convert_timezone(F.lit(session_zone), F.lit(zone), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)
