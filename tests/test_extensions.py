import math
import re

import pytest

from flowtable.plans import extensions as plan
from tests.conftest import SF, assert_same_rows, rows_of_spark

CASES = [
    (plan.user_aggregate_function, plan.USER_AGGREGATE_SQL),
    (plan.user_window_function, plan.USER_WINDOW_SQL),
    (plan.user_stateful_step, plan.USER_STATEFUL_STEP_SQL),
    (plan.user_defined_source, plan.USER_SOURCE_SQL),
    (plan.user_writer_sink, plan.USER_WRITER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, oracle, job, sql):
    assert_same_rows(job(spark, SF), oracle, sql)


def test_per_row_function_against_python(spark):
    got = {r[0]: r[1:] for r in rows_of_spark(plan.user_function_per_row(spark, SF))}
    src = spark.read.parquet(f"{SF}/key_events.parquet").collect()
    assert len(got) == len(src)
    pat = re.compile(r"\berror\b", re.IGNORECASE)
    for r in src:
        note = r.note or ""
        spike = None if r.val is None else r.val > plan.SPIKE_LEVEL
        assert got[r.seq] == (r.ev_key, bool(pat.search(note)), spike, len(note.split()))


def test_table_function_against_python(spark):
    got = sorted(rows_of_spark(plan.user_table_function(spark, SF)))
    want = sorted((r.line_id, i, t, len(t)) for r in spark.read.parquet(f"{SF}/text_lines.parquet").collect()
                  for i, t in enumerate(r.line.split()))
    assert got == want


def test_accumulator_merge_is_order_free():
    acc = plan.MeanVariance()
    vals = [3.0, 1.5, 8.25, -2.0, 4.0]
    parts = [acc.add(acc.create(), {"val": v}) for v in vals]
    left = acc.merge(acc.merge(parts[0], parts[1]), acc.merge(parts[2], acc.merge(parts[3], parts[4])))
    right = parts[4]
    for p in parts[:4]:
        right = acc.merge(right, p)
    n, mean, sd = acc.result(left)
    assert n == 5 and math.isclose(mean, sum(vals) / 5)
    assert math.isclose(sd, acc.result(right)[2])


def test_step_by_key_batch_form_equals_sql(spark, oracle):
    from flowtable.operators.extensions import step_by_key
    ev = spark.read.parquet(f"{SF}/key_events.parquet").select("seq", "ev_key", "val")
    got = step_by_key(ev, ["ev_key"], "seq", plan.delta_step, plan.STEP_OUTPUT_SCHEMA)
    assert_same_rows(got, oracle, plan.USER_STATEFUL_STEP_SQL)


def test_groups_spanning_arrow_batches(spark):
    from flowtable.operators.extensions import apply_by_runs
    # Small Arrow batches force every group to be split across batches.
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(k, i) for k in ["a", "b", "c", None] for i in range(40)]
        df = spark.createDataFrame(rows, "k string, i long").repartition(3)

        def summarize(key, pdf):
            import pandas as pd
            return pd.DataFrame({"k": [key[0]], "n": [len(pdf)], "s": [int(pdf["i"].sum())],
                                 "ordered": [bool(pdf["i"].is_monotonic_increasing)]})

        got = sorted(rows_of_spark(apply_by_runs(df, ["k"], ["i"], summarize, "k string, n long, s long, ordered boolean")),
                     key=repr)
        assert got == sorted([(k, 40, 780, True) for k in ["a", "b", "c", None]], key=repr)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
