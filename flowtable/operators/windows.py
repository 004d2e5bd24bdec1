"""Event-time windows over epoch-millisecond columns.

Windows are half-open ``[start, start + size)`` and epoch aligned (optionally shifted by an
offset); empty windows produce nothing.  Window membership is computed with integer
arithmetic inside the JVM, and every aggregate is planned as partial + final, so a hot key
or a crowded window is combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtable.functions.time import floor_to, ms_to_ts
from flowtable.operators.scan import DEFAULT_ROWS_PER_CHUNK, chunk_cuts, chunk_order, with_place


def window_starts(ms: Column, size_ms: int, slide_ms: int, offset_ms: int = 0) -> Column:
    """Array of the starts ``offset + k * slide`` of every window that holds ``ms``."""
    if size_ms <= 0 or slide_ms <= 0:
        raise ValueError("size and slide must be positive")
    last = floor_to(ms, slide_ms, offset_ms)
    first = floor_to(ms - F.lit(size_ms) + F.lit(slide_ms), slide_ms, offset_ms)
    # sequence(first, last, slide) lists every start s with s <= ms < s + size; when the
    # size is below the slide, a row in a gap between windows has none.
    return F.when(first <= last, F.sequence(first, last, F.lit(slide_ms).cast("long"))).otherwise(
        F.array().cast("array<bigint>"))


def assign_windows(df: DataFrame, time_col: str, size_ms: int, slide_ms: int | None = None,
                   offset_ms: int = 0) -> DataFrame:
    """One row per (input row, window holding it) with ``_wstart`` in epoch ms.

    A tumbling window (slide == size) needs no explode.
    """
    slide_ms = slide_ms or size_ms
    rows = df.where(F.col(time_col).isNotNull())
    if slide_ms == size_ms:
        return rows.withColumn("_wstart", floor_to(F.col(time_col), size_ms, offset_ms))
    return rows.withColumn("_wstart", F.explode(window_starts(F.col(time_col), size_ms, slide_ms, offset_ms)))


def window_aggregate(df: DataFrame, keys: list[str], time_col: str, size_ms: int,
                     aggs: list[Column], slide_ms: int | None = None, offset_ms: int = 0) -> DataFrame:
    """``keys, window_start, window_end, aggs...`` for every non-empty window."""
    win = assign_windows(df, time_col, size_ms, slide_ms, offset_ms)
    out = win.groupBy(*keys, "_wstart").agg(*aggs)
    return out.select(
        *keys,
        ms_to_ts(F.col("_wstart")).alias("window_start"),
        ms_to_ts(F.col("_wstart") + F.lit(size_ms)).alias("window_end"),
        *[c for c in out.columns if c not in keys and c != "_wstart"],
    )


def count_and_sum(value_col: str) -> list[Column]:
    """``events`` and ``val_sum`` (null when every value is null)."""
    return [F.count(F.lit(1)).alias("events"), F.sum(value_col).alias("val_sum")]


def session_ids(df: DataFrame, keys: list[str], time_col: str, gap_ms: int,
                rows_per_chunk: int | None = None) -> DataFrame:
    """Add ``_session``: rows of a key sorted by time start a new session when the gap to
    the previous row exceeds ``gap_ms`` (rows exactly ``gap_ms`` apart share a session).

    One pass over the rows, spread over (key, time-chunk) groups so a hot key is handled
    by many tasks: within a chunk, ``lag`` marks the gaps and a running count numbers them;
    per chunk, its first and last times and gap count go to a small chunk table, where a
    window per key decides whether the chunk's first row opens a session and how many
    sessions earlier chunks opened.
    """
    t = F.col(time_col)
    tagged = with_place(df, keys, time_col, chunk_cuts(df, time_col, rows_per_chunk or DEFAULT_ROWS_PER_CHUNK))
    inner = Window.partitionBy("_place").orderBy(time_col)
    prev_in = F.lag(time_col).over(inner)
    flagged = tagged.withColumn("_gap", F.when(prev_in.isNotNull() & (t - prev_in > gap_ms), 1).otherwise(0))
    flagged = flagged.withColumn("_run", F.sum("_gap").over(inner.rowsBetween(Window.unboundedPreceding, 0)))

    per_chunk = flagged.groupBy("_place").agg(
        F.min(time_col).alias("_first_t"), F.max(time_col).alias("_last_t"), F.sum("_gap").alias("_gaps"))
    by_chunk = chunk_order(keys)
    prev_last = F.lag("_last_t").over(by_chunk)
    opens = F.when(prev_last.isNull() | (F.col("_first_t") - prev_last > gap_ms), 1).otherwise(0)
    chunks = per_chunk.withColumn("_opens", opens)
    chunks = chunks.withColumn("_before", F.coalesce(
        F.sum(F.col("_opens") + F.col("_gaps")).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).select("_place", "_opens", "_before")

    joined = flagged.join(chunks, "_place")
    session = (F.col("_before") + F.col("_opens") + F.col("_run")).cast("long")
    return joined.select(*df.columns, session.alias("_session"))


def session_aggregate(df: DataFrame, keys: list[str], time_col: str, gap_ms: int,
                      aggs: list[Column], rows_per_chunk: int | None = None) -> DataFrame:
    """``keys, session_start, session_end, aggs...``; the end is the last time plus the gap."""
    sess = session_ids(df.where(F.col(time_col).isNotNull()), keys, time_col, gap_ms, rows_per_chunk)
    out = sess.groupBy(*keys, "_session").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), *aggs)
    return out.select(
        *keys,
        ms_to_ts(F.col("_first")).alias("session_start"),
        ms_to_ts(F.col("_last") + F.lit(gap_ms)).alias("session_end"),
        *[c for c in out.columns if c not in keys and c not in ("_session", "_first", "_last")],
    )


def with_running_total(window_counts: DataFrame, keys: list[str], count_col: str,
                       total_col: str) -> DataFrame:
    """Running total of ``count_col`` over a key's windows in start order.

    Runs over the aggregated window table (one row per key and window), whose size is
    bounded by the time span, not by the number of input rows.
    """
    w = Window.partitionBy(*keys).orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return window_counts.withColumn(total_col, F.sum(count_col).over(w))


def member_lists(df: DataFrame, time_col: str, order_col: str, size_ms: int, entry: Column,
                 sep: str = "|") -> DataFrame:
    """``window_start, members``: entries of each window's rows ordered by time then
    ``order_col``, joined by ``sep``."""
    win = assign_windows(df, time_col, size_ms)
    out = win.groupBy("_wstart").agg(
        F.array_sort(F.collect_list(F.struct(F.col(time_col).alias("t"), F.col(order_col).alias("o"),
                                             entry.alias("e")))).alias("_m"))
    return out.select(ms_to_ts(F.col("_wstart")).alias("window_start"),
                      F.array_join(F.transform("_m", lambda m: m["e"]), sep).alias("members"))
