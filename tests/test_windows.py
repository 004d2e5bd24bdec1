import pytest

from flowtable.plans import windows as plan
from tests.conftest import SF, assert_same_rows

CASES = [
    (plan.tumbling_window_sum, plan.TUMBLING_SQL),
    (plan.sliding_window_fold, plan.SLIDING_SQL),
    (plan.sliding_window_inverse_sum, plan.SLIDING_INVERSE_SQL),
    (plan.session_window_agg, plan.SESSION_SQL),
    (plan.window_count_all, plan.WINDOW_COUNT_ALL_SQL),
    (plan.window_with_running_total, plan.WINDOW_RUNNING_TOTAL_SQL),
    (plan.window_member_list, plan.WINDOW_MEMBER_LIST_SQL),
    (plan.interval_join_logins_orders, plan.INTERVAL_JOIN_SQL),
    (plan.tumbling_window_join, plan.TUMBLING_JOIN_SQL),
    (plan.sliding_window_join, plan.SLIDING_JOIN_SQL),
    (plan.session_window_join, plan.SESSION_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, oracle, job, sql):
    assert_same_rows(job(spark, SF), oracle, sql)
