"""Watermarks and late data over rows in arrival order.

The watermark a row meets is the largest event time among strictly earlier arrivals minus
a delay.  It is global (not per key), so it is computed with the chunked prefix scan: the
arrival order is cut into chunks, each chunk's maximum is taken in parallel, and a prefix
maximum over the small chunk table is joined back -- no single-task window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.functions.time import floor_to
from flowtable.operators.scan import Running, running


def disorder_audit(df: DataFrame, order_col: str, time_col: str, delay_ms: int) -> DataFrame:
    """Add ``watermark`` (met on arrival) and ``lag_ms`` (behind the newest time so far)."""
    r = running(df, [], order_col, [
        Running("_prev_max", "max", F.col(time_col), inclusive=False),
        Running("_max", "max", F.col(time_col)),
    ])
    return r.select(
        *df.columns,
        (F.col("_prev_max") - F.lit(delay_ms)).alias("watermark"),
        F.when(F.col(time_col).isNotNull(), F.col("_max") - F.col(time_col)).alias("lag_ms"),
    )


def classify(df: DataFrame, order_col: str, time_col: str, size_ms: int, delay_ms: int,
             lateness_ms: int, carried_max: int | None = None, carried_count: int = 0) -> DataFrame:
    """Add ``_wstart`` and ``status`` (``on_time``, ``late`` or ``too_late``) per row.

    With ``last = window_start + size - 1`` and ``wm`` the watermark on arrival: a row is on
    time when it has no earlier row or ``wm < last``; late when ``wm < last + lateness``;
    otherwise too late.  Lateness depends on the row's window, not its own time.
    """
    rows = df.where(F.col(time_col).isNotNull())
    r = running(rows, [], order_col, [
        Running("_prev_max", "max", F.col(time_col), inclusive=False),
        Running("_earlier", "count", F.lit(1), inclusive=False),
    ])
    start = floor_to(F.col(time_col), size_ms)
    last = start + F.lit(size_ms - 1)
    prev_max = F.col("_prev_max")
    if carried_max is not None:
        prev_max = F.greatest(prev_max, F.lit(int(carried_max)).cast("long"))
    earlier = F.col("_earlier") + F.lit(int(carried_count))
    wm = prev_max - F.lit(delay_ms)
    status = (F.when((earlier == 0) | (wm < last), "on_time")
              .when(wm < last + F.lit(lateness_ms), "late")
              .otherwise("too_late"))
    return r.select(*df.columns, start.alias("_wstart"), status.alias("status"))
