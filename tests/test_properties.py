"""Property tests: sessions and windowed counts for generated inputs, shuffled and spread over
varied partition counts and chunk sizes, against plain Python statements of the rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowtable.operators.windows import session_aggregate, window_aggregate

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 60_000)), min_size=1, max_size=60)


def _sessions(rows, gap):
    out = []
    for key in {k for k, _ in rows}:
        times = sorted(t for k, t in rows if k == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((key, start, prev + gap, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((key, start, prev + gap, n))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, gap=st.sampled_from([0, 1000, 5000]), parts=st.integers(1, 5), chunk=st.sampled_from([1, 4, 1 << 20]))
def test_sessions_property(spark, rows, gap, parts, chunk):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "k string, t long").repartition(parts)
    got = session_aggregate(df, ["k"], "t", gap, [F.count(F.lit(1)).alias("n")], rows_per_chunk=chunk)
    got = sorted((k, round(s.timestamp() * 1000), round(e.timestamp() * 1000), n) for k, s, e, n in got.collect())
    assert got == _sessions(rows, gap)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, size=st.sampled_from([2000, 5000]), slide=st.sampled_from([1000, 3000, 5000]))
def test_window_membership_property(spark, rows, size, slide):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "k string, t long")
    offset = (-size) % slide
    got = window_aggregate(df, ["k"], "t", size, [F.count(F.lit(1)).alias("n")], slide, offset)
    got = sorted((k, round(s.timestamp() * 1000), n) for k, s, _, n in got.collect())
    want = {}
    for k, t in rows:
        start = offset + ((t - offset) // slide) * slide
        while start > t - size:
            want[(k, start)] = want.get((k, start), 0) + 1
            start -= slide
    assert got == sorted((k, s, n) for (k, s), n in want.items())
