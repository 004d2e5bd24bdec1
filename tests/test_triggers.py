"""Triggers against plain Python folds over random series (shuffled input, several keys)."""

import random

import pytest
from pyspark.sql import functions as F

from flowtable.operators import triggers
from tests.conftest import assert_rows_close, rows_of_spark


def _series(seed, n=400):
    rnd = random.Random(seed)
    rows, level = [], {}
    for i in range(n):
        key = rnd.choice(["hot", "hot", "hot", "a", "b", "c"])
        level[key] = level.get(key, 0.0) + rnd.choice([0.5, 1.0, 3.0, -4.0, 12.0])
        val = None if rnd.random() < 0.05 else round(level[key], 2)
        note = rnd.choice(["ok", "error x", "Error", "no errors", None])
        rows.append((i * 5 + rnd.randint(0, 4), key, val, note))
    rnd.shuffle(rows)
    return rows


def _delta_brute(rows, threshold, purge):
    out, by_key = [], {}
    for seq, key, val, _ in sorted(rows):
        if val is not None:
            by_key.setdefault(key, []).append((seq, val))
    for key, series in by_key.items():
        anchor, fired, pane = series[0][1], 0, [series[0]]
        for seq, val in series[1:]:
            pane.append((seq, val))
            if val - anchor > threshold:
                fired += 1
                anchor = val
                out.append((key, fired, seq, len(pane), sum(v for _, v in pane)))
                if purge:
                    pane = []
    return out


def _evict_brute(rows, n, after):
    out, by_key = [], {}
    for seq, key, val, note in sorted(rows):
        by_key.setdefault(key, []).append((val, note is not None and "error" in note))
    for key, series in by_key.items():
        for k in range(1, len(series) // n + 1):
            pane = [(v, m) for i, (v, m) in enumerate(series[:k * n]) if not m or (after and i >= k * n - n)]
            vals = [v for v, _ in pane if v is not None]
            out.append((key, k, len(pane), sum(vals) if vals else None))
    return out


@pytest.mark.parametrize("seed,purge", [(1, False), (2, True), (3, False), (4, True)])
def test_delta_trigger_matches_loop(spark, seed, purge):
    rows = _series(seed)
    df = spark.createDataFrame(rows, "seq long, k string, v double, note string").repartition(3)
    got = triggers.delta_trigger(df, ["k"], "seq", "v", 10.0, purge=purge)
    assert_rows_close(rows_of_spark(got), _delta_brute(rows, 10.0, purge))


@pytest.mark.parametrize("stretch,threshold", [(2, 10.0), (3, 0.0), (1000, 0.5), (5, 3.25)])
def test_a_hot_key_fires_alike_in_many_stretches(spark, monkeypatch, stretch, threshold):
    monkeypatch.setattr(triggers, "STRETCH", stretch)
    rng, value, rows = random.Random(stretch), -200.0, []
    for i in range(3000):
        value += rng.choice([0.0, 0.1, 0.25, 1.0, 3.25, 10.0, -4.0, 60.0 if rng.random() < 0.1 else 0.5])
        rows.append((i, rng.choice(["hot", "hot", "hot", None, "b"]), value, None))
    df = spark.createDataFrame(rows, "seq long, k string, v double, note string").repartition(4)
    got = triggers.delta_firings(df, ["k"], "seq", "v", threshold)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([r[:3] for r in _delta_brute(rows, threshold, False)], key=str)


def test_delta_worked_examples(spark):
    rows = [(i, "k", v) for i, v in enumerate([1.0, 5.0, 11.0, 12.0, 0.0, 23.0])]
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    keep = sorted(rows_of_spark(triggers.delta_trigger(df, ["k"], "seq", "v", 10.0)))
    purge = sorted(rows_of_spark(triggers.delta_trigger(df, ["k"], "seq", "v", 10.0, purge=True)))
    assert keep == [("k", 1, 3, 4, 29.0), ("k", 2, 5, 6, 52.0)]
    assert purge == [("k", 1, 3, 4, 29.0), ("k", 2, 5, 2, 23.0)]


@pytest.mark.parametrize("after", [False, True])
def test_eviction_matches_loop(spark, after):
    rows = _series(7 if after else 8)
    df = spark.createDataFrame(rows, "seq long, k string, v double, note string")
    got = triggers.evicting_count_trigger(df, ["k"], "seq", "v", 5, F.col("note").contains("error"), after)
    assert_rows_close(rows_of_spark(got), _evict_brute(rows, 5, after))


def test_count_trigger_twelve_ones(spark):
    df = spark.createDataFrame([(i, "w", 1.0) for i in range(12)], "seq long, k string, v double")
    got = sorted(rows_of_spark(triggers.count_trigger(df, ["k"], "seq", "v", 5)))
    assert got == [("w", 1, 4, 5, 5.0), ("w", 2, 9, 10, 10.0)]
