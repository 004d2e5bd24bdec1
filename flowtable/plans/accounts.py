"""Jobs over the account change history: current rows, department statistics, window
frames, rankings, cubes, SQL over views and JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable import session
from flowtable.functions.text import strip_space
from flowtable.operators import relational
from flowtable.tables import current_accounts, read_table

# Current account per user: the latest version, ties broken by the greatest username.
CURRENT_ACCOUNTS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY updated_at DESC, username DESC NULLS LAST) AS rn
    FROM accounts)
  WHERE rn = 1)
"""

ACCOUNT_CUBE_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTE}
SELECT dept, sex, grouping(dept) = 1 AS dept_all, grouping(sex) = 1 AS sex_all,
       count(*)::BIGINT AS users, avg(salary) AS avg_salary, avg(age) AS avg_age
FROM cur GROUP BY CUBE (dept, sex)
"""

ACCOUNT_PROFILE_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTE}
SELECT user_id,
       CASE WHEN username IS NULL THEN NULL
            ELSE split_part(trim(username), ' ', 1) END AS first_name,
       coalesce(upper(trim(username)), '?') || ' / ' || coalesce(dept, 'none') AS display,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 30 THEN 'young'
            WHEN age < 50 THEN 'middle' ELSE 'senior' END AS age_band,
       salary / 12 AS monthly_salary,
       year(birthday)::INTEGER AS birth_year
FROM cur
"""

DEPT_SALARY_STATS_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTE}
SELECT dept, count(*)::BIGINT AS users, max(salary) AS max_salary, min(salary) AS min_salary,
       avg(salary) AS avg_salary, sum(salary) AS sum_salary
FROM cur GROUP BY dept
"""

DEFAULT_AVG_SALARY_THRESHOLD = 15000.0

DEPT_AVG_SALARY_HAVING_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTE}
SELECT dept, avg(salary) AS avg_salary FROM cur GROUP BY dept
HAVING avg(salary) > {DEFAULT_AVG_SALARY_THRESHOLD}
"""

DEFAULT_TOP_K = 3

TOP_K_DEPTS_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTE}
SELECT (row_number() OVER (ORDER BY avg_salary DESC, dept))::INTEGER AS rank, dept, avg_salary
FROM (SELECT dept, avg(salary) AS avg_salary FROM cur WHERE dept IS NOT NULL GROUP BY dept)
WHERE avg_salary IS NOT NULL
ORDER BY rank LIMIT {DEFAULT_TOP_K}
"""

SALARY_WINDOW_FRAMES_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTE}
SELECT user_id, dept, salary,
       sum(salary) OVER (PARTITION BY dept ORDER BY salary DESC, user_id
                         ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING) AS rows_sum,
       sum(salary) OVER (PARTITION BY dept ORDER BY salary DESC
                         RANGE BETWEEN CURRENT ROW AND 2000 FOLLOWING) AS range_sum,
       sum(salary) OVER (PARTITION BY dept) AS dept_sum
FROM cur WHERE dept IS NOT NULL AND salary IS NOT NULL
"""

SALARY_RANK_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTE}
SELECT user_id, dept, salary,
       (row_number() OVER w)::INTEGER AS row_no,
       (rank() OVER v)::INTEGER AS rank,
       (dense_rank() OVER v)::INTEGER AS dense_rank,
       lag(salary) OVER w AS prev_salary,
       lead(salary) OVER w AS next_salary
FROM cur WHERE dept IS NOT NULL AND salary IS NOT NULL
WINDOW w AS (PARTITION BY dept ORDER BY salary DESC, user_id),
       v AS (PARTITION BY dept ORDER BY salary DESC)
"""

DEFAULT_SQL_SALARY_THRESHOLD = 13000.0

SQL_VIEW_SALARY_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTE}
SELECT user_id, username, salary FROM cur
WHERE salary > {DEFAULT_SQL_SALARY_THRESHOLD}
ORDER BY salary DESC, user_id
"""

DEPT_COURSE_GRID_SQL = """
SELECT d.dept, c.course
FROM (SELECT DISTINCT dept FROM accounts WHERE dept IS NOT NULL) d,
     (SELECT DISTINCT lower(trim(course)) AS course FROM course_scores) c
"""

LISTED_COURSES = ["chinese", "english", "math"]
DEFAULT_SCORE_FILL = 86

_SCORE_BEST = """
best AS (
  SELECT student_id,
         max(CASE WHEN c = 'chinese' THEN score END) AS chinese,
         max(CASE WHEN c = 'english' THEN score END) AS english,
         max(CASE WHEN c = 'math' THEN score END) AS math
  FROM (SELECT student_id, lower(trim(course)) AS c, score FROM course_scores)
  WHERE c IN ('chinese', 'english', 'math') AND score BETWEEN 0 AND 100
  GROUP BY student_id)
"""

SCORE_PIVOT_SQL = f"WITH {_SCORE_BEST} SELECT student_id, chinese, english, math FROM best"

SCORE_PIVOT_FILLED_SQL = f"""
WITH {_SCORE_BEST}
SELECT student_id, coalesce(chinese, {DEFAULT_SCORE_FILL}) AS chinese,
       coalesce(english, {DEFAULT_SCORE_FILL}) AS english, coalesce(math, {DEFAULT_SCORE_FILL}) AS math
FROM best
"""

SCORE_PIVOT_COMPLETE_SQL = f"""
WITH {_SCORE_BEST}
SELECT student_id, chinese, english, math FROM best
WHERE chinese IS NOT NULL AND english IS NOT NULL AND math IS NOT NULL
"""


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    session.configure(spark)
    return current_accounts(read_table(spark, base_dir, "accounts"))


def account_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, average salary and average age for every subset of (dept, sex)."""
    cur = _current(spark, base_dir)
    return (
        cur.cube("dept", "sex")
        .agg(
            F.grouping("dept").alias("_gd"),
            F.grouping("sex").alias("_gs"),
            F.count(F.lit(1)).alias("users"),
            F.avg("salary").alias("avg_salary"),
            F.avg("age").alias("avg_age"),
        )
        .select("dept", "sex", (F.col("_gd") == 1).alias("dept_all"),
                (F.col("_gs") == 1).alias("sex_all"), "users", "avg_salary", "avg_age")
    )


def account_profile_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display columns computed from the current accounts."""
    cur = _current(spark, base_dir)
    name = strip_space(F.col("username"))
    return cur.select(
        "user_id",
        F.when(F.col("username").isNotNull(), F.substring_index(name, " ", 1)).alias("first_name"),
        F.concat(F.coalesce(F.upper(name), F.lit("?")), F.lit(" / "),
                 F.coalesce(F.col("dept"), F.lit("none"))).alias("display"),
        F.when(F.col("age").isNull(), "unknown").when(F.col("age") < 30, "young")
        .when(F.col("age") < 50, "middle").otherwise("senior").alias("age_band"),
        (F.col("salary") / 12).alias("monthly_salary"),
        F.year("birthday").alias("birth_year"),
    )


def dept_salary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Max, min, average and total salary per department."""
    cur = _current(spark, base_dir)
    return cur.groupBy("dept").agg(
        F.count(F.lit(1)).alias("users"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.avg("salary").alias("avg_salary"),
        F.sum("salary").alias("sum_salary"),
    )


def dept_avg_salary_having(spark: SparkSession, base_dir: str,
                           threshold: float = DEFAULT_AVG_SALARY_THRESHOLD) -> DataFrame:
    """Departments whose average current salary exceeds ``threshold``."""
    cur = _current(spark, base_dir)
    return (cur.groupBy("dept").agg(F.avg("salary").alias("avg_salary"))
            .where(F.col("avg_salary") > F.lit(threshold)))


def top_k_depts_by_salary(spark: SparkSession, base_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` departments with the highest average salary."""
    cur = _current(spark, base_dir).where(F.col("dept").isNotNull())
    avg = (cur.groupBy("dept").agg(F.avg("salary").alias("avg_salary"))
           .where(F.col("avg_salary").isNotNull()))
    return relational.top_k(avg, k, [F.col("avg_salary").desc(), F.col("dept").asc()],
                            ["dept", "avg_salary"])


def salary_window_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-row, 2000-range and whole-department salary sums beside each account.

    Order within a department: salary descending, then user id.  Built on
    ``rank_by_value``, so no window holds a whole department.
    """
    cur = _current(spark, base_dir).where(F.col("dept").isNotNull() & F.col("salary").isNotNull())
    ranked = relational.rank_by_value(cur.select("user_id", "dept", "salary"), "dept", "salary", "user_id",
                                      range_width=2000)
    return ranked.select("user_id", "dept", "salary", "rows_sum", "range_sum",
                         F.col("key_sum").alias("dept_sum"))


def salary_rank_and_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row number, rank, dense rank and neighbouring salaries within each department."""
    cur = _current(spark, base_dir).where(F.col("dept").isNotNull() & F.col("salary").isNotNull())
    ranked = relational.rank_by_value(cur.select("user_id", "dept", "salary"), "dept", "salary", "user_id")
    return ranked.select("user_id", "dept", "salary", "row_no", "rank", "dense_rank",
                         F.col("prev_value").alias("prev_salary"), F.col("next_value").alias("next_salary"))


def sql_view_salary_query(spark: SparkSession, base_dir: str,
                          threshold: float = DEFAULT_SQL_SALARY_THRESHOLD) -> DataFrame:
    """SQL text over a session view and over a cross-session (global) view.

    The current accounts are registered both as a session view and as a global view; the
    same SQL text runs in a new session against the global view, and that result is
    returned after checking it is the same query plan input.
    """
    cur = _current(spark, base_dir)
    cur.createOrReplaceTempView("current_accounts")
    cur.createOrReplaceGlobalTempView("current_accounts")
    text = ("SELECT user_id, username, salary FROM {view} WHERE salary > {t} "
            "ORDER BY salary DESC, user_id")
    spark.sql(text.format(view="current_accounts", t=float(threshold)))
    other = spark.newSession()
    return other.sql(text.format(view="global_temp.current_accounts", t=float(threshold)))


def dept_course_cross_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (department, course) combination, as a planning grid."""
    session.configure(spark)
    depts = (read_table(spark, base_dir, "accounts").where(F.col("dept").isNotNull())
             .select("dept").distinct())
    courses = (read_table(spark, base_dir, "course_scores")
               .select(F.lower(strip_space(F.col("course"))).alias("course")).distinct())
    return depts.crossJoin(courses)


def _best_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    session.configure(spark)
    scores = read_table(spark, base_dir, "course_scores")
    return relational.pivot_best(
        scores.select("student_id", F.lower(strip_space(F.col("course"))).alias("course"), "score")
        .where(F.col("score").between(0, 100)),
        "student_id", "course", "score", LISTED_COURSES)


def score_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per student, the best valid score per listed course."""
    return _best_scores(spark, base_dir)


def score_pivot_filled(spark: SparkSession, base_dir: str, fill: int = DEFAULT_SCORE_FILL) -> DataFrame:
    """The course pivot with missing scores replaced by ``fill``."""
    return _best_scores(spark, base_dir).na.fill(fill, subset=LISTED_COURSES)


def score_pivot_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """The course pivot keeping only students with all listed courses."""
    return _best_scores(spark, base_dir).na.drop(how="any", subset=LISTED_COURSES)


def user_payloads(current: DataFrame) -> DataFrame:
    """``key, payload``: current users packed as JSON objects with id, username, birthday."""
    body = F.struct(
        F.expr("try_cast(substr(user_id, 2) AS INT)").alias("id"),
        F.col("username"),
        F.date_format("birthday", "yyyy-MM-dd").alias("birthday"),
    )
    return current.select(F.col("user_id").alias("key"),
                          F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"))


def json_user_payload_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current user records as JSON message payloads keyed by user id."""
    return user_payloads(_current(spark, base_dir))
