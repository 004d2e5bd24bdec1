"""The chunked prefix scan must equal plain window functions for any chunk size, including
a hot key, null keys and null values."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowtable.operators.scan import Running, chunk_cuts, running, with_place
from flowtable.operators.windows import session_ids
from tests.conftest import assert_rows_close, rows_of_spark


def _rows(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One hot key holds about a third of the rows; None is a key of its own.
        key = "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", "c", None])
        val = None if rnd.random() < 0.1 else round(rnd.uniform(-50, 50), 2)
        out.append((i * 3 + rnd.randint(0, 2), key, val))
    return out


@pytest.mark.parametrize("chunk", [1, 7, 64, 1 << 20])
def test_running_equals_windows(spark, chunk):
    df = spark.createDataFrame(_rows(400, chunk), "seq long, k string, v double")
    got = running(df, ["k"], "seq", [
        Running("n", "count", F.lit(1)),
        Running("s", "sum", F.col("v")),
        Running("lo", "min", F.col("v")),
        Running("hi", "max", F.col("v")),
        Running("prev_hi", "max", F.col("v"), inclusive=False),
        Running("prev_v", "last", F.struct(F.col("v").alias("x")), inclusive=False),
    ], rows_per_chunk=chunk).select("seq", "n", "s", "lo", "hi", "prev_hi", F.col("prev_v.x").alias("pv"),
                                    F.col("prev_v").isNull().alias("first"))
    w = Window.partitionBy("k").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.count(F.lit(1)).over(upto), F.sum("v").over(upto), F.min("v").over(upto),
                     F.max("v").over(upto), F.max("v").over(before), F.lag("v").over(w),
                     (F.row_number().over(w) == 1))
    assert_rows_close(rows_of_spark(got), rows_of_spark(want))


@pytest.mark.parametrize("chunk", [1, 5, 1 << 20])
def test_global_scan_without_keys(spark, chunk):
    df = spark.createDataFrame(_rows(300, 11), "seq long, k string, v double")
    got = running(df, [], "seq", [Running("m", "max", F.col("v"), inclusive=False)], rows_per_chunk=chunk)
    want = df.select("seq", F.max("v").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)))
    assert sorted(rows_of_spark(got.select("seq", "m"))) == sorted(rows_of_spark(want))


@pytest.mark.parametrize("chunk", [1, 3, 1 << 20])
def test_sessions_across_chunks(spark, chunk):
    # Times 0, 2, 5 s with a 2 s gap give sessions [0, 2] and [5]; equal times share one.
    rows = [("a", 0), ("a", 2000), ("a", 5000), ("a", 5000), ("b", 0), ("b", 2001), ("a", 7000)]
    df = spark.createDataFrame(rows, "k string, t long")
    got = session_ids(df, ["k"], "t", 2000, rows_per_chunk=chunk)
    sess = sorted(rows_of_spark(got.select("k", "t", "_session")))
    assert sess == [("a", 0, 1), ("a", 2000, 1), ("a", 5000, 2), ("a", 5000, 2), ("a", 7000, 2),
                    ("b", 0, 1), ("b", 2001, 2)]


def test_rows_of_a_scan_move_once(spark):
    """With every join planned as a shuffle join, the rows themselves pass one exchange; the
    others hold the small table of chunks."""
    df = spark.createDataFrame(_rows(200, 1), "seq long, k string, v double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = running(df, ["k"], "seq", [Running("s", "sum", F.col("v"))], rows_per_chunk=50)
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One for the rows; partial aggregates by place, chunks by key and carried values by place.
    assert plan.count("Exchange hashpartitioning") == 4


def test_chunks_stay_even_beside_a_stray_value(spark):
    df = spark.range(1000).union(spark.createDataFrame([(10 ** 15,)], "id long"))
    placed = with_place(df, [], "id", chunk_cuts(df, "id", 100))
    sizes = [r["count"] for r in placed.groupBy("_place").count().collect()]
    assert len(sizes) >= 10 and max(sizes) <= 150


def test_rows_without_an_order_value_come_first(spark):
    df = spark.createDataFrame([(None, 1), (1, 2), (2, 4), (3, 8)], "seq long, v long")
    got = running(df, [], "seq", [Running("s", "sum", F.col("v"))], rows_per_chunk=1)
    assert sorted(r["s"] for r in got.collect()) == [1, 3, 7, 15]
