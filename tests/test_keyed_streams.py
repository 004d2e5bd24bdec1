"""Streams with keyed state, run over small made-up rows in two portions with a stop between."""

import os
import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from flowtable.streaming import keyed

START = datetime(2026, 1, 1)


def run(spark, scratch, portions, schema, build):
    root = os.path.join(scratch, uuid.uuid4().hex)
    for portion in portions:
        spark.createDataFrame(portion, schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        result = build(spark.readStream.schema(schema).parquet(f"{root}/in"))
        keyed.append(result, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(result.schema).parquet(f"{root}/out")


def test_panes_count_evicted_rows_as_arrivals(spark, scratch):
    rows = [("a", 3, None, "error"), ("a", 1, 1.0, None), ("a", 2, 2.0, "error"), ("b", 4, None, None)]
    later = [("a", 5, 4.0, "Error"), ("a", 6, None, "fine"), ("b", 7, None, None)]
    got = run(spark, scratch, [rows, later], "ev_key string, seq bigint, val double, note string",
              lambda s: keyed.count_trigger_panes(s, F.col("note").contains("error"), n=2))
    assert sorted(map(tuple, got.collect())) == [
        ("a", 1, 2, 2, 1, 1.0), ("a", 2, 5, 4, 2, 5.0), ("b", 1, 7, 2, 2, None)]


def test_login_monitor_keeps_state_over_a_stop(spark, scratch):
    rows = [(1, "u", "n", "Rome"), (2, "u", "n", "Oslo"), (2, "u", "n", "Oslo")]
    later = [(2, "u", "n", "Oslo"), (3, "u", "n", "OSLO"), (4, "u", "n", "Rome"), (5, "u", "n", None), (6, "u", "n", None)]
    got = run(spark, scratch, [rows, later], "login_id bigint, user_id string, name string, address string",
              keyed.login_monitor).orderBy("login_id").collect()
    assert [(r.login_id, r.login_count, r.status) for r in got] == [
        (1, 1, "ok"), (2, 2, "error"), (3, 3, "ok"), (4, 4, "error"), (5, 5, "error"), (6, 6, "ok")]
    assert got[3].addresses == ["Rome", "OSLO", "Oslo"]


def test_login_monitor_sorts_a_batch_and_takes_the_first_of_copies(spark, scratch):
    rows = [(4, "u", None, "Rome"), (2, "u", None, None), (4, "u", None, "Oslo"), (1, "u", None, None), (3, "v", "n", "Oslo")]
    only_copies = [(2, "u", None, "Bern"), (4, "u", None, "Rome")]
    got = run(spark, scratch, [rows, only_copies, [(9, "u", None, "ROME")]], "login_id bigint, user_id string, name string, address string",
              keyed.login_monitor).orderBy("login_id").collect()
    assert list(map(tuple, got)) == [
        (1, "u", None, 1, "ok", []), (2, "u", None, 2, "ok", []), (3, "v", "n", 1, "ok", ["Oslo"]),
        (4, "u", None, 3, "error", ["Rome"]), (9, "u", None, 4, "ok", ["ROME", "Rome"])]


def test_windows_close_with_the_watermark_and_drop_late_rows(spark, scratch):
    rows = [("a", 1000), ("a", 7000)]
    later = [("a", 100_000)]
    too_late = [("a", 2000), ("a", 300_000)]
    got = run(spark, scratch, [rows, later, too_late], "k string, ms bigint",
              lambda s: keyed.window_counts(s, ["k"], "ms", 10_000, 5000, "2 seconds"))
    starts = {round((r.window_start - START).total_seconds() + (START - datetime(1970, 1, 1)).total_seconds()): r.events
              for r in got.collect()}
    assert starts == {-5: 1, 0: 2, 5: 1, 95: 1, 100: 1}


def test_sessions_share_an_exact_gap_even_across_a_stop(spark, scratch):
    def at(us, text):
        return text, START + timedelta(microseconds=us)

    portions = [[at(0, "x y x")], [at(5_000_000, "x")], [at(10_000_001, "x")], [at(86_400_000_000, "end")]]
    got = run(spark, scratch, portions, "payload string, log_ts timestamp", keyed.word_sessions).collect()
    assert sorted((r.word, (r.session_start - START) / timedelta(microseconds=1), r["count"]) for r in got) == [
        ("x", 0, 3), ("x", 10_000_001, 1), ("y", 0, 1)]
