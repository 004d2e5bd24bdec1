"""Streams that close periods, sessions and loads, or follow a growing list, over made-up rows.

Each portion of rows arrives in a micro-batch of its own, with a stop of the stream after it.
"""

import os
import uuid
from datetime import date, datetime, timedelta
from unittest.mock import Mock

import pandas as pd

from flowtable.streaming import gate, ledger, loads

HOUR, START = 3_600_000, 1_767_225_600_000  # 2026-01-01 in UTC
ORDERS = "order_id bigint, user_id string, item struct<product:string,price:double,num:int>, ev_ms bigint"


def at(ms):
    return datetime(2026, 1, 1) + timedelta(milliseconds=ms)


def outputs(spark, scratch, build, schemas, *inputs):
    """What the stream adds to its table after each portion."""
    root, seen, found = os.path.join(scratch, uuid.uuid4().hex), 0, []
    for portions in zip(*inputs):
        for i, (rows, schema) in enumerate(zip(portions, schemas)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/in{i}")
        result = build(*[spark.readStream.schema(s).parquet(f"{root}/in{i}") for i, s in enumerate(schemas)])
        ledger.start(result, f"{root}/out", f"{root}/checkpoint").awaitTermination()
        rows = sorted(map(tuple, spark.read.schema(result.schema).parquet(f"{root}/out").collect()), key=str)
        found.append([r for r in rows if r not in [x for f in found for x in f]])
        seen += len(found[-1])
        assert seen == len(rows)  # nothing comes twice
    return found


def order(order_id, ms, product="pen", price=2.0, num=3, user="u"):
    return order_id, user, (product, price, num), START + ms


def test_sales_carry_totals_over_hours_and_stops(spark, scratch):
    portions = [[order(1, 0), order(1, 0), order(2, HOUR + 1000, price=None), order(3, 5, None)],
                [order(4, HOUR - 1500), order(5, HOUR + 2000)],  # the first is late but in time
                [order(6, 5 * HOUR)], [order(7, 9 * HOUR, "end")]]
    got = outputs(spark, scratch, ledger.product_sales, [ORDERS], portions)
    assert got[:2] == [[], []]
    assert sorted(got[2], key=str) == sorted([
        ("pen", at(0), 2, 12.0, 2, 12.0), (None, at(0), 1, 6.0, 1, 6.0), ("pen", at(HOUR), 2, 6.0, 4, 18.0)], key=str)
    assert got[3] == [("pen", at(5 * HOUR), 1, 6.0, 5, 24.0)]


def test_reports_name_silent_keys_every_hour(spark, scratch):
    portions = [[("a", 1, 7.0, at(0)), ("b", 2, None, at(10))], [("a", 3, None, at(HOUR + 5000))],
                [("a", 4, 9.0, at(3 * HOUR + 1))], [("end", 5, None, at(4 * HOUR + 60_000))]]
    got = outputs(spark, scratch, ledger.status_reports, ["ev_key string, seq bigint, val double, ingest_ts timestamp"], portions)
    schema = ledger.REPORTS_SCHEMA
    rows = ledger.busy_hours(spark.createDataFrame([r for part in got for r in part], schema)).orderBy("report_ts", "ev_key").collect()
    assert list(map(tuple, rows)) == [
        (at(HOUR), "a", 1, 1, at(0), 7.0), (at(HOUR), "b", 1, 1, at(10), None),
        (at(2 * HOUR), "a", 1, 2, at(HOUR + 5000), 7.0), (at(2 * HOUR), "b", 0, 1, at(10), None),
        (at(4 * HOUR), "a", 1, 3, at(3 * HOUR + 1), 9.0), (at(4 * HOUR), "b", 0, 1, at(10), None)]


def test_a_key_with_events_gets_one_frame_and_keeps_one_timer():
    state, timers = Mock(), set()
    handle = Mock(registerTimer=timers.add, deleteTimer=timers.discard, getValueState=lambda *_: state)
    state.update = lambda value: state.configure_mock(**{"get.return_value": value, "exists.return_value": True})
    state.exists.return_value = False
    reports = ledger._StatusReports()
    reports.init(handle)
    for end, over in ((1, 3), (5, 6)):
        rows = pd.DataFrame({"end_ms": [end * HOUR], "events": [2], "last_seen": [at(0)], "last_val": [None]})
        frames = list(reports.handleInputRows(("a",), iter([rows]), Mock(getCurrentWatermarkInMs=lambda: over * HOUR + 5)))
        assert len(frames) == 1 and timers == {(over + 1) * HOUR}
    assert list(frames[0]["hour_events"]) == [0, 2, 0] and list(frames[0]["total_events"]) == [2, 4, 4]


def test_a_late_row_joins_two_visits(spark, scratch):
    logins = [[(1, "u", START + 101_000)], [(2, "v", START + 101_500)], [(9, "end", START + HOUR)], [(9, "end", START + 2 * HOUR)]]
    orders = [[order(1, 99_000), order(2, 103_000), order(2, 103_000), order(3, 105_001, None, None, 1)], [order(4, 102_900, user=None)],
              [order(9, HOUR, user="end")], [order(9, 2 * HOUR, user="end")]]
    got = outputs(spark, scratch, ledger.user_visits, ["login_id bigint, user_id string, login_ms bigint", ORDERS], logins, orders)
    assert got[:2] == [[], []]
    assert [x for part in got[2:] for x in part if x[0] != "end"] == [
        ("u", at(99_000), at(103_000), [1], [1, 2], 12.0), ("u", at(105_001), at(105_001), [], [3], 0.0),
        ("v", at(101_500), at(101_500), [2], [], 0.0)]


def test_the_gate_follows_its_list_without_a_restart(spark, scratch):
    root = os.path.join(scratch, uuid.uuid4().hex)
    listed, schema = "user_id string, added_at timestamp", "req_id bigint, user_id string, url string, req_ms bigint"
    add = lambda rows, kind, name: spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
    add([], listed, "list")
    add([(1, "u", "/", START), (1, "u", "/", START), (2, None, None, START + 5)], schema, "in")
    stream = spark.readStream.schema(schema).parquet(f"{root}/in")
    query = gate.start_gate(stream, lambda s: s.read.schema(listed).parquet(f"{root}/list"), f"{root}/out", f"{root}/checkpoint", "0 seconds")
    query.processAllAvailable()
    add([("u", at(1000)), ("u", at(9000)), ("nobody", at(0))], listed, "list")
    add([(3, "u", "/", START + 999), (4, "u", "/", START + 1000), (5, "U", "/", START + 1001)], schema, "in")
    query.processAllAvailable()
    query.stop()
    got = {r["req_id"]: (r["allowed"], r["blocked_since"]) for r in gate.decisions(spark, f"{root}/out").collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (True, None), 4: (False, at(1000)), 5: (True, None)}


def test_loads_are_matched_within_themselves(spark, scratch):
    root, day = os.path.join(scratch, uuid.uuid4().hex), [date(2026, 1, d) for d in (1, 2, 3)]
    rows = [[(day[0], "login", 1, "u", None), (day[0], "login", 1, "u", None), (day[0], "request", 1, "u", "/a"), (day[0], "request", 2, None, "/b")],
            [(day[1], "request", 3, "u", "/c"), (day[1], "request", 3, "u", "/c")], [(day[2], "login", 4, "u", None)]]
    spark.createDataFrame([], "value string").write.text(f"{root}/new")
    query = loads.start_loads(spark, f"{root}/new", f"{root}/out", f"{root}/checkpoint", "0 seconds")
    for names in ([0], [1, 2]):  # the second poll finds two loads
        for i in names:
            spark.createDataFrame(rows[i], loads.LOAD_SCHEMA).write.parquet(f"{root}/load{i}")
        spark.createDataFrame([(f"{root}/load{i}",) for i in names], "value string").write.mode("append").text(f"{root}/new")
        query.processAllAvailable()
    query.stop()
    assert sorted(map(tuple, loads.figures(spark, f"{root}/out").collect())) == [
        (day[0], 1, 2, 1, 1, 1), (day[1], 0, 1, 1, 0, 1), (day[2], 1, 0, 0, 0, 0)]
    assert sorted(map(tuple, loads.orphan_requests(spark, f"{root}/out").collect()), key=str) == [
        (day[0], 2, None, "/b"), (day[1], 3, "u", "/c")]
