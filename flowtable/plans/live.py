"""Jobs run as native Structured Streaming queries over tables served in arrival order:
watermarked window sums, a stream-stream interval join and retry de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable import session
from flowtable.functions.text import ASCII_WHITESPACE, ascii_tokens
from flowtable.operators import words
from flowtable.sinks import epochs
from flowtable.streaming import delivery
from flowtable.streaming import lateness as stream_lateness
from flowtable.streaming import windows as stream_windows
from flowtable.streaming.metrics import BatchMetrics
from flowtable.tables import stream_table

# Watermark delay: rows further behind the newest event time than this are dropped.  It
# must exceed the disorder of the inputs (tables here span days, with rows hours late).
DEFAULT_DELAY = "7 days"
KEY_EVENTS_SCHEMA = "seq bigint, ev_key string, ev_ms bigint, val double, note string, ingest_ts timestamp"
LOGINS_SCHEMA = "login_id bigint, user_id string, name string, ip string, address string, login_ms bigint"
ORDERS_SCHEMA = ("order_id bigint, user_id string, item struct<product:string,price:double,num:int>, "
                 "ev_ms bigint")


def stream_tumbling_window_sum(spark: SparkSession, base_dir: str, delay: str = DEFAULT_DELAY,
                               size_ms: int = 5000) -> DataFrame:
    """Per key and 5-second window, count and value sum kept up to date by a streaming
    aggregation in update mode; rows more than ``delay`` behind the watermark are dropped.
    Returns the final state of every window."""
    session.configure(spark)
    root = session.work_dir(spark, "stream_window_sums")
    events = stream_table(spark, base_dir, "key_events", KEY_EVENTS_SCHEMA)
    sums = stream_windows.window_sums_stream(events, ["ev_key"], "ev_ms", "val", size_ms, delay)
    delivery.drain(stream_windows.start_epoch_sink(sums, f"{root}/out", f"{root}/checkpoint", "update"))
    schema = "ev_key string, window_start timestamp, window_end timestamp, events bigint, val_sum double"
    return stream_windows.latest_rows(spark, f"{root}/out", schema, ["ev_key", "window_start"]).select(
        "ev_key", "window_start", "window_end", "events", "val_sum")


def stream_interval_join(spark: SparkSession, base_dir: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Logins joined with the same user's orders within two seconds, as a stream-stream join
    whose inputs drop copies within the watermark."""
    session.configure(spark)
    root = session.work_dir(spark, "stream_interval_join")
    logins = stream_windows.dedup_stream(
        stream_table(spark, base_dir, "logins", LOGINS_SCHEMA).select("login_id", "user_id", "name", "login_ms"),
        ["login_id"], "login_ms", delay, event_ts="_login_ts")
    orders = stream_windows.dedup_stream(
        stream_table(spark, base_dir, "order_events", ORDERS_SCHEMA).select(
            "order_id", "user_id", F.col("item.product").alias("product"), "ev_ms"),
        ["order_id"], "ev_ms", delay, event_ts="_order_ts")
    pairs = stream_windows.interval_join_stream(logins, orders, "user_id", "_login_ts", "_order_ts", -2000, 2000)
    out = pairs.select("user_id", "login_id", "order_id", "name", "product",
                       F.greatest("login_ms", "ev_ms").alias("ts_ms"))
    delivery.drain(stream_windows.start_epoch_sink(out, f"{root}/out", f"{root}/checkpoint", "append"))
    return epochs.read_epochs(spark, f"{root}/out",
                              "user_id string, login_id bigint, order_id bigint, name string, product string, "
                              "ts_ms bigint")


def stream_publish_dedup(spark: SparkSession, base_dir: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Each message id of the log stream delivered once: copies left by producer retries
    are dropped as they arrive (the first copy seen wins)."""
    session.configure(spark)
    root = session.work_dir(spark, "stream_publish_dedup")
    log = stream_table(spark, base_dir, "msg_log", delivery.LOG_SCHEMA)
    unique = stream_windows.dedup_stream(log, ["msg_id"], None, delay, ts_col="log_ts").select(
        "msg_id", "topic", "part_no", "offset", "payload")
    delivery.drain(stream_windows.start_epoch_sink(unique, f"{root}/out", f"{root}/checkpoint", "append"))
    return epochs.read_epochs(spark, f"{root}/out",
                              "msg_id string, topic string, part_no int, offset bigint, payload string")


def stream_late_event_side_output(spark: SparkSession, base_dir: str, delay_ms: int = 2000,
                                  lateness_ms: int = 2000, size_ms: int = 5000) -> DataFrame:
    """Classify the event stream as on time, late or too late for its 5-second window,
    micro-batch by micro-batch, writing window counts of accepted rows and a side output of
    too-late rows; returns the classification."""
    session.configure(spark)
    root = session.work_dir(spark, "stream_late_events")
    events = stream_table(spark, base_dir, "key_events", KEY_EVENTS_SCHEMA).select("seq", "ev_key", "ev_ms", "val")
    classifier = stream_lateness.LateClassifier(root, "seq", "ev_ms", size_ms, delay_ms, lateness_ms)
    delivery.drain(stream_lateness.start_late_classifier(events, classifier, f"{root}/checkpoint"))
    return stream_lateness.read_classified(spark, root)


def stream_sql_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the text topic written as SQL text over a view of the log stream; the
    streaming query runs in update mode and the final count of every word is returned."""
    session.configure(spark)
    root = session.work_dir(spark, "stream_sql_word_count")
    log = stream_table(spark, base_dir, "msg_log", delivery.LOG_SCHEMA)
    log.createOrReplaceTempView("log_stream")
    counts = spark.sql(
        "SELECT word, count(*) AS count FROM ("
        "  SELECT explode(filter(split(payload, :whitespace), t -> t != '')) AS word"
        "  FROM log_stream WHERE topic = 'lines.raw') GROUP BY word",
        args={"whitespace": ASCII_WHITESPACE})
    delivery.drain(stream_windows.start_epoch_sink(counts, f"{root}/out", f"{root}/checkpoint", "update"))
    return stream_windows.latest_rows(spark, f"{root}/out", "word string, count bigint", ["word"])


LINE_METRICS_SQL = r"""
WITH t AS (SELECT len(list_filter(regexp_split_to_array(line, '[ \t\n\x0b\f\r]+'), lambda x: x <> '')) AS n FROM text_lines)
SELECT count(*)::BIGINT AS lines, count_if(n = 0)::BIGINT AS blank_lines, coalesce(sum(n), 0)::BIGINT AS tokens,
       count_if(n > 300)::BIGINT AS long_lines
FROM t
"""


def stream_line_metrics(spark: SparkSession, base_dir: str, files_at_once: int = 200) -> DataFrame:
    """Line totals of a stream that splits lines into tokens and writes them to a table.

    The totals ride on the writing query: each micro-batch reports its own, and a listener
    adds them up."""
    session.configure(spark)
    root = session.work_dir(spark, "stream_line_metrics")
    name = f"line-metrics-{root.rsplit('/', 1)[-1]}"
    tokens = (stream_table(spark, base_dir, "text_lines", "line string", files_at_once)
              .select(ascii_tokens(F.col("line")).alias("_tokens")).observe("lines", *words.line_metrics()))
    metrics = BatchMetrics(name, "lines")
    spark.streams.addListener(metrics)
    try:
        query = (tokens.writeStream.queryName(name).format("parquet").option("path", f"{root}/tokens")
                 .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        metrics.wait()
    finally:
        spark.streams.removeListener(metrics)
    columns = ["lines", "blank_lines", "tokens", "long_lines"]
    totals = metrics.totals()
    return spark.createDataFrame([[totals.get(c, 0) for c in columns]], ", ".join(f"{c} bigint" for c in columns))
