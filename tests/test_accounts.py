import json

import pytest

from flowtable.plans import accounts as plan
from tests.conftest import SF, assert_same_rows, rows_of_spark

CASES = [
    (plan.account_cube, plan.ACCOUNT_CUBE_SQL),
    (plan.account_profile_projection, plan.ACCOUNT_PROFILE_SQL),
    (plan.dept_salary_stats, plan.DEPT_SALARY_STATS_SQL),
    (plan.dept_avg_salary_having, plan.DEPT_AVG_SALARY_HAVING_SQL),
    (plan.salary_window_frames, plan.SALARY_WINDOW_FRAMES_SQL),
    (plan.salary_rank_and_offsets, plan.SALARY_RANK_SQL),
    (plan.dept_course_cross_join, plan.DEPT_COURSE_GRID_SQL),
    (plan.score_pivot, plan.SCORE_PIVOT_SQL),
    (plan.score_pivot_filled, plan.SCORE_PIVOT_FILLED_SQL),
    (plan.score_pivot_complete, plan.SCORE_PIVOT_COMPLETE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, oracle, job, sql):
    assert_same_rows(job(spark, SF), oracle, sql)


def test_top_k_ordered(spark, oracle):
    assert_same_rows(plan.top_k_depts_by_salary(spark, SF), oracle, plan.TOP_K_DEPTS_SQL, ordered=True)


def test_sql_views_across_sessions(spark, oracle):
    assert_same_rows(plan.sql_view_salary_query(spark, SF), oracle, plan.SQL_VIEW_SALARY_SQL, ordered=True)


def test_user_payload_decodes_back(spark, oracle):
    got = {k: json.loads(p) for k, p in rows_of_spark(plan.json_user_payload_encode(spark, SF))}
    want = oracle.sql(f"WITH {plan.CURRENT_ACCOUNTS_CTE} SELECT user_id, username, "
                      "strftime(birthday, '%Y-%m-%d') FROM cur").fetchall()
    assert len(got) == len(want)
    for user_id, username, birthday in want:
        body = got[user_id]
        assert set(body) == {"id", "username", "birthday"}
        assert body["id"] == int(user_id[1:])
        assert body["username"] == username and body["birthday"] == birthday


def test_pivot_example(spark):
    from flowtable.operators.relational import pivot_best
    rows = [("1", "math", 85), ("1", "chinese", 80), ("1", "english", 90), ("2", "math", 90),
            ("2", "chinese", 80), ("2", "math", 90)]
    df = spark.createDataFrame(rows, "student_id string, course string, score int")
    got = sorted(rows_of_spark(pivot_best(df, "student_id", "course", "score", plan.LISTED_COURSES)))
    assert got == [("1", 80, 90, 85), ("2", 80, None, 90)]


def test_rank_by_value_matches_windows_with_ties(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from flowtable.operators.relational import rank_by_value
    from tests.conftest import assert_rows_close
    # Many ties, one dominant department, salary range edges exactly 2000 apart.
    rows = [(f"u{i:03d}", "big" if i % 5 else "small", float((i * 7) % 9) * 1000.0) for i in range(120)]
    df = spark.createDataFrame(rows, "user_id string, dept string, salary double")
    got = rank_by_value(df, "dept", "salary", "user_id", range_width=2000).select(
        "user_id", "row_no", "rank", "dense_rank", "prev_value", "next_value", "rows_sum", "range_sum", "key_sum")
    w = Window.partitionBy("dept").orderBy(F.col("salary").desc(), "user_id")
    r = Window.partitionBy("dept").orderBy(F.col("salary").desc())
    want = df.select("user_id", F.row_number().over(w), F.rank().over(r), F.dense_rank().over(r),
                     F.lag("salary").over(w), F.lead("salary").over(w),
                     F.sum("salary").over(w.rowsBetween(0, 1)),
                     F.sum("salary").over(r.rangeBetween(0, 2000)),
                     F.sum("salary").over(Window.partitionBy("dept")))
    assert_rows_close(rows_of_spark(got), rows_of_spark(want))
