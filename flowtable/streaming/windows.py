"""Native Structured Streaming forms of window aggregation, interval joins and
de-duplication, driven by event-time watermarks.

* ``window_sums_stream`` -- per key and event-time window, count and sum, maintained in
  ``update`` mode: every micro-batch emits the windows it changed; rows older than the
  watermark are dropped.
* ``interval_join_stream`` -- a stream-stream inner join on key and a time range; the
  watermarks on both sides bound the join state.
* ``dedup_stream`` -- ``dropDuplicatesWithinWatermark`` on an id: the first copy seen wins.

``latest_rows`` reads an update-mode output kept by the epoch sink: per key, the row of
the newest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.functions.time import ms_to_ts
from flowtable.sinks import epochs

#: Length of a stretch of time in an interval join's keys, in spans of its interval: wide enough
#: that few rows touch two.
STRETCH_SPANS = 8


def with_event_time(stream: DataFrame, ms_col: str, delay: str, ts_col: str = "_event_ts") -> DataFrame:
    """Add an event-time column from epoch ms and a watermark of ``delay`` on it."""
    return stream.withColumn(ts_col, ms_to_ts(F.col(ms_col))).withWatermark(ts_col, delay)


def window_sums_stream(stream: DataFrame, keys: list[str], ms_col: str, value_col: str, size_ms: int,
                       delay: str, slide_ms: int | None = None) -> DataFrame:
    """``keys, window_start, window_end, events, val_sum`` per key and window."""
    timed = with_event_time(stream.where(F.col(ms_col).isNotNull()), ms_col, delay)
    win = F.window("_event_ts", f"{size_ms} milliseconds", f"{slide_ms or size_ms} milliseconds")
    return (timed.groupBy(*keys, win.alias("w"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum(value_col).alias("val_sum"))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events", "val_sum"))


def dedup_stream(stream: DataFrame, id_cols: list[str], ms_col: str | None, delay: str,
                 ts_col: str | None = None, event_ts: str = "_event_ts") -> DataFrame:
    """Drop later copies of a row id seen within the watermark delay.

    With ``ms_col`` the watermark is defined on a new instant column ``event_ts``; with
    ``ts_col`` on that existing instant column.
    """
    if ts_col is None:
        stream = with_event_time(stream, ms_col, delay, event_ts)
    else:
        stream = stream.withWatermark(ts_col, delay)
    return stream.dropDuplicatesWithinWatermark(id_cols)


def interval_join_stream(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                         lower_ms: int, upper_ms: int) -> DataFrame:
    """Stream-stream inner join: equal ``key`` and ``lower <= right - left <= upper``.

    ``left_ts`` and ``right_ts`` are instant columns that already carry watermarks; the
    watermarks bound how long each side's rows are kept in the join state.

    A stream join compares each new row with all kept rows of its key, so the keys also hold a
    stretch of time: right rows lie in one, left rows in every one that their interval touches.
    """
    if lower_ms > upper_ms:
        raise ValueError("lower bound exceeds upper bound")
    width = STRETCH_SPANS * max(1, upper_ms - lower_ms)
    stretch = lambda ts, shift_ms: F.floor((F.unix_millis(ts) + F.lit(int(shift_ms))) / F.lit(width)).cast("long")
    lt = left.where(F.col(key).isNotNull()).withColumnRenamed(left_ts, "_lts").withColumn(
        "_lstretch", F.explode(F.sequence(stretch("_lts", lower_ms), stretch("_lts", upper_ms))))
    rt = right.where(F.col(key).isNotNull()).withColumnRenamed(key, "_rkey").withColumnRenamed(
        right_ts, "_rts").withColumn("_rstretch", stretch("_rts", 0))
    cond = ((F.col(key) == F.col("_rkey")) & (F.col("_lstretch") == F.col("_rstretch"))
            & (F.col("_rts") >= F.col("_lts") + F.expr(f"INTERVAL {int(lower_ms)} MILLISECONDS"))
            & (F.col("_rts") <= F.col("_lts") + F.expr(f"INTERVAL {int(upper_ms)} MILLISECONDS")))
    return lt.join(rt, cond, "inner").drop("_rkey", "_lts", "_rts", "_lstretch", "_rstretch")


def start_epoch_sink(result: DataFrame, root: str, checkpoint: str, mode: str):
    """Write every micro-batch of ``result`` exactly once through the epoch sink."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        epochs.write_epoch(batch, root, epoch_id)

    return (result.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(processingTime="0 seconds").start())


def latest_rows(spark: SparkSession, root: str, schema: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the newest epoch (the final state of an update stream)."""
    paths = sorted(epochs.committed(spark, root).items())
    if not paths:
        return spark.createDataFrame([], schema)
    parts = [spark.read.schema(schema).parquet(p).withColumn("_epoch", F.lit(e)) for e, p in paths]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    value_cols = [c for c in rows.columns if c not in keys and c != "_epoch"]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("_epoch")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in value_cols])

