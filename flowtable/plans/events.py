"""Jobs over keyed timed readings (``key_events``): row routing, running state, triggers,
eviction, watermarks and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from flowtable import session
from flowtable.functions.time import local_text, ms_to_ts
from flowtable.operators import lateness, triggers
from flowtable.operators.scan import Running, running
from flowtable.sinks.files import write_time_buckets
from flowtable.tables import read_table

KEY = ["ev_key"]
ERROR_TEXT = "error"
DEFAULT_ZONE = "Asia/Shanghai"
TRIGGER_COUNT = 5
DELTA_THRESHOLD = 10.0
WINDOW_MS = 5000
WATERMARK_DELAY_MS = 2000
ALLOWED_LATENESS_MS = 2000
DEFAULT_PARTITIONS = 8


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, base_dir, "key_events")


def _has_error(note) -> F.Column:
    """Case-sensitive substring test; a null note does not match."""
    return F.coalesce(note.contains(ERROR_TEXT), F.lit(False))


# ---------------------------------------------------------------- routing and filters

EVENT_BRANCH_SQL = """
SELECT seq, ev_key,
       CASE WHEN contains(note, 'error') THEN 'error'
            WHEN starts_with(note, 'warn') THEN 'warn'
            WHEN starts_with(note, 'info') THEN 'info' END AS branch
FROM key_events
WHERE contains(note, 'error') OR starts_with(note, 'warn') OR starts_with(note, 'info')
"""

EVENT_ERROR_EXCLUSION_SQL = """
SELECT * FROM key_events WHERE NOT coalesce(contains(note, 'error'), false)
"""

EVENT_TIME_FORMAT_SQL = """
SELECT seq, epoch_ms(ev_ms) AS ev_time,
       strftime(timezone('Asia/Shanghai', timezone('UTC', epoch_ms(ev_ms))), '%Y-%m-%d %H:%M:%S.%g') AS ev_text,
       strftime(timezone('Asia/Shanghai', timezone('UTC', epoch_ms(ev_ms))), '%Y-%m-%d-%H') AS ev_hour
FROM key_events
"""

HOURLY_BUCKET_SQL = """
SELECT strftime(timezone('Asia/Shanghai', ingest_ts), '%Y-%m-%d-%H') AS bucket, count(*)::BIGINT AS rows
FROM key_events GROUP BY 1
"""


def route_branches(df: DataFrame) -> DataFrame:
    """Label each row with the first branch whose predicate it meets; drop the rest.

    Branches in order: ``error`` (note contains 'error'), ``warn`` (starts with 'warn'),
    ``info`` (starts with 'info').
    """
    note = F.col("note")
    branch = (F.when(_has_error(note), "error")
              .when(note.startswith("warn"), "warn")
              .when(note.startswith("info"), "info"))
    return df.withColumn("branch", branch).where(F.col("branch").isNotNull())


def event_branch_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route events to branches; each branch is delivered as its own output folder.

    The routed rows are written once, partitioned by branch (one folder per branch), and
    the returned rows are read back from those folders.
    """
    routed = route_branches(_events(spark, base_dir)).select("seq", "ev_key", "branch")
    out = session.work_dir(spark, "event_branches")
    routed.write.partitionBy("branch").parquet(out)
    schema = "seq bigint, ev_key string, branch string"
    return spark.read.schema(schema).parquet(out).select("seq", "ev_key", "branch")


def event_error_exclusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event whose note does not contain 'error' -- the exact complement."""
    return _events(spark, base_dir).where(~_has_error(F.col("note")))


def event_time_format(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Epoch-millisecond event times as instants and as local text in ``zone``."""
    ev = _events(spark, base_dir)
    ts = ms_to_ts(F.col("ev_ms"))
    return ev.select("seq", ts.alias("ev_time"),
                     local_text(spark, ts, zone, "yyyy-MM-dd HH:mm:ss.SSS").alias("ev_text"),
                     local_text(spark, ts, zone, "yyyy-MM-dd-HH").alias("ev_hour"))


def rebalance_events(spark: SparkSession, base_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """The same rows hash-partitioned by key into exactly ``n`` partitions."""
    if n < 1:
        raise ValueError("n must be >= 1")
    return _events(spark, base_dir).repartition(n, "ev_key")


def hourly_bucket_write(spark: SparkSession, base_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Write every event into the folder of its arrival hour in ``zone``; report row counts
    per bucket as read back from the written folders."""
    ev = _events(spark, base_dir)
    out = write_time_buckets(ev, session.work_dir(spark, "hourly_buckets"), "ingest_ts", zone)
    schema = ev.schema.add(StructField("bucket", StringType()))
    back = spark.read.schema(schema).parquet(out)
    return back.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- running state

RUNNING_SUM_SQL = """
SELECT seq, ev_key, count(*) OVER w AS running_count, sum(val) OVER w AS running_sum
FROM key_events
WINDOW w AS (PARTITION BY ev_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_REDUCE_SQL = """
SELECT seq, ev_key, min(val) OVER w AS running_min, max(val) OVER w AS running_max,
       count(val) OVER w AS value_count
FROM key_events
WINDOW w AS (PARTITION BY ev_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_sum_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event, its key's running count and running sum of values in arrival order."""
    ev = _events(spark, base_dir).select("seq", "ev_key", "val")
    r = running(ev, KEY, "seq", [Running("running_count", "count", F.lit(1)),
                                 Running("running_sum", "sum", F.col("val"))])
    return r.select("seq", "ev_key", "running_count", "running_sum")


def running_reduce_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event, the running minimum, maximum and count of its key's values."""
    ev = _events(spark, base_dir).select("seq", "ev_key", "val")
    r = running(ev, KEY, "seq", [Running("running_min", "min", F.col("val")),
                                 Running("running_max", "max", F.col("val")),
                                 Running("value_count", "count", F.col("val"))])
    return r.select("seq", "ev_key", "running_min", "running_max", "value_count")


# ---------------------------------------------------------------- triggers and eviction

_POSITIONS = """
pos AS (
  SELECT ev_key, seq, val, coalesce(contains(note, 'error'), false) AS m,
         row_number() OVER w AS rn,
         sum(val) OVER w AS run_sum,
         count(CASE WHEN NOT coalesce(contains(note, 'error'), false) THEN 1 END) OVER w AS keep_n,
         sum(CASE WHEN NOT coalesce(contains(note, 'error'), false) THEN val END) OVER w AS keep_sum
  FROM key_events
  WINDOW w AS (PARTITION BY ev_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

COUNT_TRIGGER_SQL = f"""
WITH {_POSITIONS}
SELECT ev_key, (rn // 5)::BIGINT AS firing_no, seq, rn::BIGINT AS events, run_sum AS val_sum
FROM pos WHERE rn % 5 = 0
"""

EVICT_BEFORE_SQL = f"""
WITH {_POSITIONS}
SELECT ev_key, (rn // 5)::BIGINT AS firing_no, keep_n::BIGINT AS events, keep_sum AS val_sum
FROM pos WHERE rn % 5 = 0
"""

EVICT_AFTER_SQL = f"""
WITH {_POSITIONS},
shown AS (
  SELECT ev_key, ((rn - 1) // 5 + 1)::BIGINT AS g, count(*) AS m_n, sum(val) AS m_sum
  FROM pos WHERE m GROUP BY 1, 2)
SELECT p.ev_key, (p.rn // 5)::BIGINT AS firing_no, (p.keep_n + coalesce(s.m_n, 0))::BIGINT AS events,
       CASE WHEN p.keep_sum IS NULL THEN s.m_sum WHEN s.m_sum IS NULL THEN p.keep_sum
            ELSE p.keep_sum + s.m_sum END AS val_sum
FROM pos p LEFT JOIN shown s ON s.ev_key = p.ev_key AND s.g = p.rn // 5
WHERE p.rn % 5 = 0
"""

_DELTA_WALK = """
RECURSIVE r AS (
  SELECT ev_key, seq, val, row_number() OVER (PARTITION BY ev_key ORDER BY seq) AS rn
  FROM key_events WHERE val IS NOT NULL),
walk AS (
  SELECT ev_key, rn, seq, val, val AS anchor, 0::BIGINT AS fired_so_far, false AS fired
  FROM r WHERE rn = 1
  UNION ALL
  SELECT r.ev_key, r.rn, r.seq, r.val,
         CASE WHEN r.val - w.anchor > 10 THEN r.val ELSE w.anchor END,
         w.fired_so_far + CASE WHEN r.val - w.anchor > 10 THEN 1 ELSE 0 END,
         r.val - w.anchor > 10
  FROM walk w JOIN r ON r.ev_key = w.ev_key AND r.rn = w.rn + 1)
"""

DELTA_TRIGGER_PANES_SQL = f"""
WITH {_DELTA_WALK}
SELECT ev_key, fired_so_far AS firing_no, seq, pane_rows, pane_sum FROM (
  SELECT *, count(*) OVER w AS pane_rows, sum(val) OVER w AS pane_sum FROM walk
  WINDOW w AS (PARTITION BY ev_key ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE fired
"""

DELTA_TRIGGER_PURGE_SQL = f"""
WITH {_DELTA_WALK},
panes AS (
  SELECT ev_key, fired_so_far - (CASE WHEN fired THEN 1 ELSE 0 END) + 1 AS pane,
         count(*)::BIGINT AS pane_rows, sum(val) AS pane_sum
  FROM walk GROUP BY 1, 2)
SELECT w.ev_key, w.fired_so_far AS firing_no, w.seq, p.pane_rows, p.pane_sum
FROM walk w JOIN panes p ON p.ev_key = w.ev_key AND p.pane = w.fired_so_far
WHERE w.fired
"""


def count_trigger_totals(spark: SparkSession, base_dir: str, n: int = TRIGGER_COUNT) -> DataFrame:
    """At every ``n``-th arrival of a key, the count and value sum of all its rows so far."""
    ev = _events(spark, base_dir).select("seq", "ev_key", "val")
    return triggers.count_trigger(ev, KEY, "seq", "val", n)


def evict_before_firing(spark: SparkSession, base_dir: str, n: int = TRIGGER_COUNT) -> DataFrame:
    """Count-triggered panes without the rows whose note contains 'error'."""
    ev = _events(spark, base_dir).select("seq", "ev_key", "val", "note")
    return triggers.evicting_count_trigger(ev, KEY, "seq", "val", n, F.col("note").contains(ERROR_TEXT))


def evict_after_firing(spark: SparkSession, base_dir: str, n: int = TRIGGER_COUNT) -> DataFrame:
    """Count-triggered panes where 'error' rows show once, in their first firing."""
    ev = _events(spark, base_dir).select("seq", "ev_key", "val", "note")
    return triggers.evicting_count_trigger(ev, KEY, "seq", "val", n, F.col("note").contains(ERROR_TEXT),
                                           after_firing=True)


def delta_trigger_panes(spark: SparkSession, base_dir: str, threshold: float = DELTA_THRESHOLD) -> DataFrame:
    """Delta firings per key with the rows seen so far as the pane."""
    ev = _events(spark, base_dir).select("seq", "ev_key", "val")
    return triggers.delta_trigger(ev, KEY, "seq", "val", threshold)


def delta_trigger_purge(spark: SparkSession, base_dir: str, threshold: float = DELTA_THRESHOLD) -> DataFrame:
    """Delta firings per key where each firing empties the pane."""
    ev = _events(spark, base_dir).select("seq", "ev_key", "val")
    return triggers.delta_trigger(ev, KEY, "seq", "val", threshold, purge=True)


# ---------------------------------------------------------------- watermarks and late data

WATERMARK_AUDIT_SQL = """
SELECT seq, ev_ms,
       max(ev_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark,
       CASE WHEN ev_ms IS NOT NULL THEN
         max(ev_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - ev_ms END AS lag_ms
FROM key_events
"""

_CLASSIFIED = """
c AS (
  SELECT seq, ev_ms, (ev_ms // 5000) * 5000 AS ws,
         max(ev_ms) OVER w - 2000 AS wm, count(*) OVER w AS earlier
  FROM key_events WHERE ev_ms IS NOT NULL
  WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

LATE_EVENT_STATUS_SQL = f"""
WITH {_CLASSIFIED}
SELECT seq, epoch_ms(ws) AS window_start,
       CASE WHEN earlier = 0 OR wm < ws + 4999 THEN 'on_time'
            WHEN wm < ws + 4999 + 2000 THEN 'late' ELSE 'too_late' END AS status
FROM c
"""

ALLOWED_LATENESS_COUNTS_SQL = f"""
WITH {_CLASSIFIED}
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, count(*)::BIGINT AS events
FROM c WHERE earlier = 0 OR wm < ws + 4999 + 2000
GROUP BY ws
"""


LATE_WINDOW_COUNTS_SQL = f"""
WITH {_CLASSIFIED}
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end,
       count(*) FILTER (earlier = 0 OR wm < ws + 4999)::BIGINT AS on_time,
       count(*) FILTER (earlier > 0 AND wm >= ws + 4999)::BIGINT AS late
FROM c WHERE earlier = 0 OR wm < ws + 4999 + 2000
GROUP BY ws
"""


def watermark_disorder_audit(spark: SparkSession, base_dir: str,
                             delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per event, the global watermark it met on arrival and its lag behind the newest time."""
    ev = _events(spark, base_dir).select("seq", "ev_ms")
    return lateness.disorder_audit(ev, "seq", "ev_ms", delay_ms).select("seq", "ev_ms", "watermark", "lag_ms")


def _classified(spark, base_dir, delay_ms, lateness_ms):
    ev = _events(spark, base_dir).select("seq", "ev_key", "ev_ms", "val")
    return lateness.classify(ev, "seq", "ev_ms", WINDOW_MS, delay_ms, lateness_ms)


def late_event_side_output(spark: SparkSession, base_dir: str, delay_ms: int = WATERMARK_DELAY_MS,
                           lateness_ms: int = ALLOWED_LATENESS_MS) -> DataFrame:
    """Classify every event as on time, late or too late for its 5-second window.

    The classification is written once as a table; from it, window counts of the accepted
    (on-time and late) rows and the side output of too-late rows are written as two
    separate outputs, and the classification is returned.
    """
    out = session.work_dir(spark, "late_events")
    classified = _classified(spark, base_dir, delay_ms, lateness_ms)
    classified.write.parquet(f"{out}/classified")
    table = spark.read.parquet(f"{out}/classified")
    accepted = table.where(F.col("status") != "too_late")
    (accepted.groupBy("_wstart", "status").agg(F.count(F.lit(1)).alias("events"))
     .select(ms_to_ts(F.col("_wstart")).alias("window_start"), "status", "events")
     .write.parquet(f"{out}/window_counts"))
    (table.where(F.col("status") == "too_late").drop("_wstart")
     .write.parquet(f"{out}/too_late"))
    return table.select("seq", ms_to_ts(F.col("_wstart")).alias("window_start"), "status")


def count_on_time_and_late(classified: DataFrame, too_late_path: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per window, its on-time and its late rows; too-late rows are written to ``too_late_path``.

    ``classified`` has ``_wstart`` and ``status`` from :func:`flowtable.operators.lateness.classify`.
    """
    too_late = F.col("status") == "too_late"
    classified.where(too_late).drop("_wstart").write.parquet(too_late_path)
    return classified.where(~too_late).groupBy("_wstart").agg(
        F.count_if(F.col("status") == "on_time").alias("on_time"),
        F.count_if(F.col("status") == "late").alias("late")).select(
        ms_to_ts(F.col("_wstart")).alias("window_start"),
        ms_to_ts(F.col("_wstart") + F.lit(size_ms)).alias("window_end"), "on_time", "late")


def late_event_window_counts(spark: SparkSession, base_dir: str, delay_ms: int = WATERMARK_DELAY_MS,
                             lateness_ms: int = ALLOWED_LATENESS_MS) -> DataFrame:
    """On-time and late events per 5-second window; too-late events go to a side output."""
    out = session.work_dir(spark, "late_window_counts")
    _classified(spark, base_dir, delay_ms, lateness_ms).write.parquet(f"{out}/classified")
    return count_on_time_and_late(spark.read.parquet(f"{out}/classified"), f"{out}/too_late")


def allowed_lateness_window_counts(spark: SparkSession, base_dir: str, delay_ms: int = WATERMARK_DELAY_MS,
                                   lateness_ms: int = ALLOWED_LATENESS_MS) -> DataFrame:
    """Final window counts of the rows accepted under the allowed lateness."""
    classified = _classified(spark, base_dir, delay_ms, lateness_ms)
    accepted = classified.where(F.col("status") != "too_late")
    return accepted.groupBy("_wstart").agg(F.count(F.lit(1)).alias("events")).select(
        ms_to_ts(F.col("_wstart")).alias("window_start"),
        ms_to_ts(F.col("_wstart") + F.lit(WINDOW_MS)).alias("window_end"), "events")
