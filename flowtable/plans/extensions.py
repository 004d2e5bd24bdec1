"""Jobs built on the extension points, each with a small user function of its own:

* a per-row function with a one-time setup (a reading classifier),
* a table function (Unicode-whitespace tokens with positions),
* a mergeable accumulator (count, mean and standard deviation by Chan's parallel update),
* a per-window function (median and bounds of each key's 5-second window),
* a stateful step with a custom firing rule (the delta rule as a step function), run as a
  stream over a caller-written source,
* a caller-written source serving a table in parallel row ranges,
* a caller-written writer delivering stream rows per partition.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable import session
from flowtable.functions.time import ms_to_ts
from flowtable.operators import extensions
from flowtable.sinks import epochs
from flowtable.streaming import extensions as stream_ext
from flowtable.tables import read_table

KEY_EVENTS_SCHEMA = "seq bigint, ev_key string, ev_ms bigint, val double, note string, ingest_ts timestamp"
TEXT_LINES_SCHEMA = "line_id bigint, file_path string, line_no int, line string"
SPIKE_LEVEL = 100.0
DELTA_THRESHOLD = 10.0
#: At least this many micro-batches, and more where they would hold more rows than this.
STREAM_BATCHES, BATCH_ROWS = 4, 10_000_000


# ---------------------------------------------------------------- per-row function

def reading_classifier():
    """Setup run once per task: the compiled pattern and level used by every row."""
    return {"error": re.compile(r"\berror\b", re.IGNORECASE), "spike": SPIKE_LEVEL}


def classify_readings(ctx, batch: pd.DataFrame) -> pd.DataFrame:
    notes = batch["note"].fillna("")
    return pd.DataFrame({
        "seq": batch["seq"],
        "ev_key": batch["ev_key"],
        "mentions_error": notes.map(lambda n: bool(ctx["error"].search(n))),
        "spike": batch["val"].gt(ctx["spike"]).where(batch["val"].notna(), None),
        "note_words": notes.map(lambda n: len(n.split())).astype("int64"),
    })


def user_function_per_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event: whether its note mentions the word 'error' in any case, whether its value
    is a spike, and the number of words of its note."""
    session.configure(spark)
    ev = read_table(spark, base_dir, "key_events").select("seq", "ev_key", "val", "note")
    return extensions.map_rows(
        ev, classify_readings,
        "seq bigint, ev_key string, mentions_error boolean, spike boolean, note_words bigint",
        setup=reading_classifier)


# ---------------------------------------------------------------- table function

def unicode_tokens(row: dict):
    for pos, tok in enumerate(row["line"].split()):
        yield (row["line_id"], pos, tok, len(tok))


def user_table_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per Unicode-whitespace token of every line, with its position and length."""
    session.configure(spark)
    lines = read_table(spark, base_dir, "text_lines").select("line_id", "line")
    return extensions.flat_map_rows(lines, unicode_tokens,
                                    "line_id bigint, position int, token string, length int")


# ---------------------------------------------------------------- mergeable accumulator

class MeanVariance:
    """Count, mean and sum of squared deviations, merged with Chan's parallel formula."""

    def create(self):
        return (0, 0.0, 0.0)

    def add(self, acc, row):
        v = row["val"]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return acc
        return self.merge(acc, (1, float(v), 0.0))

    def add_batch(self, acc, frame: pd.DataFrame):
        vals = frame["val"].dropna().to_numpy(dtype="float64")
        if len(vals) == 0:
            return acc
        mean = float(vals.mean())
        return self.merge(acc, (len(vals), mean, float(((vals - mean) ** 2).sum())))

    def merge(self, a, b):
        na, ma, sa = a
        nb, mb, sb = b
        if na == 0:
            return b
        if nb == 0:
            return a
        n = na + nb
        delta = mb - ma
        return (n, ma + delta * nb / n, sa + sb + delta * delta * na * nb / n)

    def result(self, acc):
        n, mean, m2 = acc
        return (n, mean if n else None, math.sqrt(m2 / (n - 1)) if n > 1 else None)


USER_AGGREGATE_SQL = """
SELECT ev_key, count(val)::BIGINT AS n, avg(val) AS mean, stddev_samp(val) AS stddev
FROM key_events GROUP BY ev_key
"""


def user_aggregate_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: count, mean and sample standard deviation of the values."""
    session.configure(spark)
    ev = read_table(spark, base_dir, "key_events").select("ev_key", "val")
    return extensions.aggregate_by_key(ev, ["ev_key"], MeanVariance(), "n bigint, mean double, stddev double")


# ---------------------------------------------------------------- per-window function

def window_summary(key: tuple, start_ms: int, rows: pd.DataFrame) -> tuple:
    vals = rows["val"].to_numpy(dtype="float64")
    vals = vals[~np.isnan(vals)]
    seqs = rows["seq"].to_numpy()
    median = float(np.median(vals)) if len(vals) else None
    return (key[0], start_ms, len(rows), median, int(seqs.min()), int(seqs.max()))


USER_WINDOW_SQL = """
SELECT ev_key, epoch_ms((ev_ms // 5000) * 5000) AS window_start, count(*)::BIGINT AS events,
       median(val) AS median_val, min(seq) AS first_seq, max(seq) AS last_seq
FROM key_events WHERE ev_ms IS NOT NULL GROUP BY ev_key, ev_ms // 5000
"""


def user_window_function(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    """Per key and 5-second window: row count, median value and first and last sequence."""
    session.configure(spark)
    ev = read_table(spark, base_dir, "key_events").select("seq", "ev_key", "ev_ms", "val")
    out = extensions.apply_per_window(
        ev, ["ev_key"], "ev_ms", size_ms, window_summary,
        "ev_key string, window_start_ms bigint, events bigint, median_val double, first_seq bigint, last_seq bigint")
    return out.select("ev_key", ms_to_ts(F.col("window_start_ms")).alias("window_start"), "events", "median_val",
                      "first_seq", "last_seq")


# ---------------------------------------------------------------- stateful step

def delta_step(key: tuple, rows: pd.DataFrame, state):
    """Custom firing rule: fire when a reading rises more than the threshold above the
    anchor (the key's first reading, then the last firing reading)."""
    anchor, fired = state if state is not None else (None, 0)
    out = []
    for seq, val in zip(rows["seq"].to_numpy(), rows["val"].to_numpy(dtype="float64")):
        if np.isnan(val):
            continue
        if anchor is None:
            anchor = val
        elif val - anchor > DELTA_THRESHOLD:
            fired += 1
            anchor = val
            out.append((key[0], fired, int(seq), float(val)))
    frame = pd.DataFrame(out, columns=["ev_key", "firing_no", "seq", "val"])
    return frame, (anchor, fired)


USER_STATEFUL_STEP_SQL = """
WITH RECURSIVE r AS (
  SELECT ev_key, seq, val, row_number() OVER (PARTITION BY ev_key ORDER BY seq) AS rn
  FROM key_events WHERE val IS NOT NULL),
walk AS (
  SELECT ev_key, rn, seq, val, val AS anchor, 0::BIGINT AS fired_so_far, false AS fired FROM r WHERE rn = 1
  UNION ALL
  SELECT r.ev_key, r.rn, r.seq, r.val,
         CASE WHEN r.val - w.anchor > 10 THEN r.val ELSE w.anchor END,
         w.fired_so_far + CASE WHEN r.val - w.anchor > 10 THEN 1 ELSE 0 END,
         r.val - w.anchor > 10
  FROM walk w JOIN r ON r.ev_key = w.ev_key AND r.rn = w.rn + 1)
SELECT ev_key, fired_so_far AS firing_no, seq, val FROM walk WHERE fired
"""

STEP_OUTPUT_SCHEMA = "ev_key string, firing_no bigint, seq bigint, val double"


def _drain(query) -> None:
    """Process everything the source offers, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _register_source(spark: SparkSession) -> None:
    stream_ext.register_source(spark)


def user_stateful_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delta firing rule as a user step function with per-key state, run as a stream
    over the events served in arrival order (file order) by the table-slice source.

    Within a micro-batch a key's rows are sorted by ``seq``; across micro-batches arrival
    order wins, so the result equals the ``seq``-ordered fold when the events arrive in
    ``seq`` order.
    """
    session.configure(spark)
    _register_source(spark)
    root = session.work_dir(spark, "user_stateful_step")
    path = f"{base_dir.rstrip('/')}/key_events.parquet"
    total = read_table(spark, base_dir, "key_events").count()
    stream = (spark.readStream.format("table_slices").schema(KEY_EVENTS_SCHEMA).option("path", path)
              .option("partitions", "4").option("rowsPerBatch", str(min(BATCH_ROWS, max(1, -(-total // STREAM_BATCHES)))))
              .load().select("seq", "ev_key", "val"))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        epochs.write_epoch(batch, f"{root}/out", epoch_id)

    q = stream_ext.start_step_stream(stream, ["ev_key"], "seq", delta_step, STEP_OUTPUT_SCHEMA, sink,
                                     f"{root}/checkpoint", available_now=False)
    _drain(q)
    return epochs.read_epochs(spark, f"{root}/out", STEP_OUTPUT_SCHEMA)


# ---------------------------------------------------------------- source and writer

USER_SOURCE_SQL = "SELECT * FROM text_lines"
USER_WRITER_SQL = "SELECT * FROM key_events"


def user_defined_source(spark: SparkSession, base_dir: str, partitions: int = 4) -> DataFrame:
    """The text lines read as a stream through the table-slice source, in parallel row
    ranges, and collected into a table."""
    session.configure(spark)
    _register_source(spark)
    root = session.work_dir(spark, "user_defined_source")
    path = f"{base_dir.rstrip('/')}/text_lines.parquet"
    total = read_table(spark, base_dir, "text_lines").count()
    stream = (spark.readStream.format("table_slices").schema(TEXT_LINES_SCHEMA).option("path", path)
              .option("partitions", str(partitions))
              .option("rowsPerBatch", str(min(BATCH_ROWS, max(1, -(-total // STREAM_BATCHES))))).load())
    q = (stream.writeStream.format("parquet").option("path", f"{root}/table")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(processingTime="0 seconds").start())
    _drain(q)
    return spark.read.schema(TEXT_LINES_SCHEMA).parquet(f"{root}/table")


def user_writer_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events streamed to a caller-written per-partition writer, read back from what it
    delivered."""
    session.configure(spark)
    root = session.work_dir(spark, "user_writer_sink")
    _register_source(spark)
    path = f"{base_dir.rstrip('/')}/key_events.parquet"
    total = read_table(spark, base_dir, "key_events").count()
    stream = (spark.readStream.format("table_slices").schema(KEY_EVENTS_SCHEMA).option("path", path)
              .option("partitions", "4").option("rowsPerBatch", str(min(BATCH_ROWS, max(1, -(-total // STREAM_BATCHES))))).load())
    q = (stream.writeStream.foreach(stream_ext.RowFileWriter(f"{root}/delivered"))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(processingTime="0 seconds").start())
    _drain(q)
    return stream_ext.read_row_files(spark, f"{root}/delivered", KEY_EVENTS_SCHEMA)
