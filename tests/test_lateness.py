"""Watermark audit and late-data classification against a per-row Python loop."""

import random

import pytest

from flowtable.operators import lateness
from tests.conftest import rows_of_spark


def _rows(seed, n=300):
    rnd = random.Random(seed)
    rows, t = [], 1_000_000
    for i in range(n):
        t += rnd.randint(0, 3000)
        late = rnd.random() < 0.2
        ev = None if rnd.random() < 0.03 else t - (rnd.randint(0, 12000) if late else 0)
        rows.append((i * 2 + 1, rnd.choice(["a", "b"]), ev))
    rnd.shuffle(rows)
    return rows


def _classify_brute(rows, size, delay, lateness_ms):
    out, high = {}, None
    for seq, _, ev in sorted(rows):
        if ev is None:
            continue
        start = ev - ev % size
        last = start + size - 1
        if high is None:
            status = "on_time"
        else:
            wm = high - delay
            status = "on_time" if wm < last else ("late" if wm < last + lateness_ms else "too_late")
        out[seq] = (start, status)
        high = ev if high is None else max(high, ev)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_classification_matches_loop(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "seq long, k string, ev long").repartition(4)
    got = {r[0]: (r[1], r[2]) for r in rows_of_spark(
        lateness.classify(df, "seq", "ev", 5000, 2000, 2000).select("seq", "_wstart", "status"))}
    want = _classify_brute(rows, 5000, 2000, 2000)
    assert got == want
    assert {s for _, s in want.values()} == {"on_time", "late", "too_late"}


def test_worked_example(spark):
    rows = [(1, "k", 1000), (2, "k", 7000), (3, "k", 2000), (4, "k", 9000), (5, "k", 3000)]
    df = spark.createDataFrame(rows, "seq long, k string, ev long")
    got = [r[1] for r in sorted(rows_of_spark(lateness.classify(df, "seq", "ev", 5000, 2000, 2000)
                                              .select("seq", "status")))]
    assert got == ["on_time", "on_time", "late", "on_time", "too_late"]


def test_audit_matches_loop(spark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, "seq long, k string, ev long")
    got = {r[0]: (r[1], r[2]) for r in rows_of_spark(
        lateness.disorder_audit(df, "seq", "ev", 2000).select("seq", "watermark", "lag_ms"))}
    high, want = None, {}
    for seq, _, ev in sorted(rows):
        wm = None if high is None else high - 2000
        if ev is not None:
            high = ev if high is None else max(high, ev)
        want[seq] = (wm, None if ev is None else high - ev)
    assert got == want
