import pytest

from flowtable.plans import activity as plan
from tests.conftest import SF, assert_same_rows

CASES = [
    (plan.request_blocklist_filter, plan.REQUEST_BLOCKLIST_SQL),
    (plan.request_dedup_by_user_url, plan.REQUEST_DEDUP_SQL),
    (plan.request_url_match, plan.REQUEST_URL_MATCH_SQL),
    (plan.union_activity_stream, plan.UNION_ACTIVITY_SQL),
    (plan.cogroup_per_key, plan.COGROUP_SQL),
    (plan.micro_batch_stream_join, plan.MICRO_BATCH_JOIN_SQL),
    (plan.user_ip_address_map, plan.USER_IP_MAP_SQL),
    (plan.login_address_check, plan.LOGIN_ADDRESS_CHECK_SQL),
    (plan.feed_line_parse, plan.FEED_LINE_PARSE_SQL),
    (plan.dept_running_avg_salary, plan.DEPT_RUNNING_AVG_SQL),
    (plan.value_history_per_user, plan.VALUE_HISTORY_PER_USER_SQL),
    (plan.value_history_final, plan.VALUE_HISTORY_FINAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, oracle, job, sql):
    assert_same_rows(job(spark, SF), oracle, sql)
