import pytest

from flowtable.plans import events as plan
from tests.conftest import SF, assert_same_rows

CASES = [
    (plan.event_branch_routing, plan.EVENT_BRANCH_SQL),
    (plan.event_error_exclusion, plan.EVENT_ERROR_EXCLUSION_SQL),
    (plan.event_time_format, plan.EVENT_TIME_FORMAT_SQL),
    (plan.hourly_bucket_write, plan.HOURLY_BUCKET_SQL),
    (plan.running_sum_per_key, plan.RUNNING_SUM_SQL),
    (plan.running_reduce_per_key, plan.RUNNING_REDUCE_SQL),
    (plan.count_trigger_totals, plan.COUNT_TRIGGER_SQL),
    (plan.evict_before_firing, plan.EVICT_BEFORE_SQL),
    (plan.evict_after_firing, plan.EVICT_AFTER_SQL),
    (plan.delta_trigger_panes, plan.DELTA_TRIGGER_PANES_SQL),
    (plan.delta_trigger_purge, plan.DELTA_TRIGGER_PURGE_SQL),
    (plan.watermark_disorder_audit, plan.WATERMARK_AUDIT_SQL),
    (plan.late_event_side_output, plan.LATE_EVENT_STATUS_SQL),
    (plan.allowed_lateness_window_counts, plan.ALLOWED_LATENESS_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, oracle, job, sql):
    assert_same_rows(job(spark, SF), oracle, sql)


def test_rebalance_keeps_rows_and_keys_together(spark, oracle):
    df = plan.rebalance_events(spark, SF, n=5)
    assert df.rdd.getNumPartitions() == 5
    assert_same_rows(df, oracle, "SELECT * FROM key_events")
    from pyspark.sql import functions as F
    per_key = df.select("ev_key", F.spark_partition_id().alias("p")).distinct().groupBy("ev_key").count()
    assert per_key.where("count > 1").count() == 0
