import re

from flowtable.plans import live, windows
from flowtable.streaming import windows as stream_windows
from flowtable.streaming.metrics import BatchMetrics
from flowtable.tables import read_table
from tests.conftest import SF, assert_same_rows, rows_of_spark


def test_stream_window_sums_equal_batch_with_wide_watermark(spark, oracle):
    assert_same_rows(live.stream_tumbling_window_sum(spark, SF), oracle, windows.TUMBLING_SQL)


def test_stream_interval_join_equals_batch(spark, oracle):
    assert_same_rows(live.stream_interval_join(spark, SF), oracle, windows.INTERVAL_JOIN_SQL)


def test_stream_dedup_keeps_one_copy_per_message(spark, oracle):
    got = rows_of_spark(live.stream_publish_dedup(spark, SF))
    ids = [r[0] for r in got]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r[0] for r in oracle.sql("SELECT DISTINCT msg_id FROM msg_log").fetchall()}
    copies = {(r[0], r[1], r[2], r[3], r[4]) for r in oracle.sql(
        'SELECT msg_id, topic, part_no, "offset", payload FROM msg_log').fetchall()}
    assert all(tuple(r) in copies for r in got)



def test_stream_late_classification_equals_batch_for_ordered_arrival(spark, oracle):
    from flowtable.plans import events
    # The table file is in seq order, so arrival order equals seq order.
    assert_same_rows(live.stream_late_event_side_output(spark, SF), oracle, events.LATE_EVENT_STATUS_SQL)


def test_line_metrics_add_up_over_micro_batches(spark, oracle, scratch):
    assert_same_rows(live.stream_line_metrics(spark, SF), oracle, live.LINE_METRICS_SQL)
    read_table(spark, SF, "text_lines").repartition(5).write.parquet(f"{scratch}/metrics/text_lines.parquet")
    assert_same_rows(live.stream_line_metrics(spark, f"{scratch}/metrics", files_at_once=2), oracle, live.LINE_METRICS_SQL)


def test_repeated_micro_batches_count_once():
    metrics = BatchMetrics("query", "lines")
    for batch, lines in [(0, 5), (1, 7), (1, 7), (2, None), (3, 1)]:
        metrics.add(batch, {"lines": lines})
    assert metrics.totals() == {"lines": 13} and metrics.batches == 4


def test_interval_join_keys_hold_time(spark):
    """A busy key's rows meet only rows of about their own time, and no pair is lost or doubled."""
    rows = spark.range(400).selectExpr("'a' AS k", "id", "timestamp_millis((id - 200) * 701) AS ts")
    others = spark.range(400).selectExpr("'a' AS k", "id AS other", "timestamp_millis((id - 200) * 500) AS ts2")
    pairs = stream_windows.interval_join_stream(rows, others, "k", "ts", "ts2", -2000, 1000)
    want = sorted((a, b) for a in range(400) for b in range(400)
                  if -2000 <= (b - 200) * 500 - (a - 200) * 701 <= 1000)
    assert sorted((r["id"], r["other"]) for r in pairs.collect()) == want
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, .*_lstretch#\d+L? = _rstretch", plan)
