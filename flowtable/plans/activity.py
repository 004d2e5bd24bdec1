"""Jobs over logins, requests and raw feed lines: block lists, de-duplication, URL tags,
unions, co-grouping, per-batch joins, per-user state and feed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable import session
from flowtable.functions.text import fold_case
from flowtable.operators import records
from flowtable.operators.history import running_history
from flowtable.operators.scan import Running, running
from flowtable.tables import distinct_by, read_table

MICRO_BATCH_MS = 5000

REQUEST_BLOCKLIST_SQL = """
SELECT * FROM requests r
WHERE r.user_id IS NULL OR r.user_id NOT IN (SELECT user_id FROM blocked_users)
"""

REQUEST_DEDUP_SQL = """
SELECT req_id, user_id, url, req_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, url ORDER BY req_id) AS rn FROM requests)
WHERE rn = 1
"""

REQUEST_URL_MATCH_SQL = """
WITH r AS (SELECT DISTINCT req_id, url FROM requests WHERE url IS NOT NULL),
h AS (SELECT req_id, url,
             CASE WHEN strpos(url, '://') > 0 THEN lower(regexp_extract(url, '://([^/?]*)', 1)) END AS host
      FROM r)
SELECT req_id, starts_with(url, 'https://') AS https, host,
       contains(lower(url), '/search') AS is_search, url LIKE '%/api/v_/%' AS api_v2,
       coalesce(lower(host) = 'shop.example', false) AS shop
FROM h
"""

UNION_ACTIVITY_SQL = """
SELECT 'login' AS kind, login_id AS src_id, user_id, login_ms AS ts_ms FROM logins
UNION ALL
SELECT 'request', req_id, user_id, req_ms FROM requests
"""

COGROUP_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, ip FROM logins WHERE user_id IS NOT NULL),
r AS (SELECT DISTINCT req_id, user_id, url FROM requests WHERE user_id IS NOT NULL),
u AS (SELECT user_id FROM l UNION SELECT user_id FROM r)
SELECT u.user_id,
       coalesce((SELECT list(ip ORDER BY ip) FROM l WHERE l.user_id = u.user_id), []) AS ips,
       coalesce((SELECT list(url ORDER BY url) FROM r WHERE r.user_id = u.user_id AND url IS NOT NULL), [])
         AS urls
FROM u
"""

MICRO_BATCH_JOIN_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, login_ms FROM logins WHERE user_id IS NOT NULL),
r AS (SELECT DISTINCT req_id, user_id, req_ms FROM requests WHERE user_id IS NOT NULL)
SELECT l.login_ms // 5000 AS batch_id, l.user_id, l.login_id, r.req_id
FROM l JOIN r ON l.user_id = r.user_id AND l.login_ms // 5000 = r.req_ms // 5000
"""

USER_IP_MAP_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, ip, address FROM logins),
per_ip AS (SELECT user_id, ip, (list(address ORDER BY login_id DESC))[1] AS addr, max(login_id) AS last_id
           FROM l GROUP BY 1, 2)
SELECT user_id, map(list(ip), list(addr)) AS ip_map, list(ip ORDER BY ip) AS ips,
       (list(addr ORDER BY last_id DESC))[1] AS last_address
FROM per_ip GROUP BY user_id
"""

LOGIN_ADDRESS_CHECK_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, name, address FROM logins),
p AS (SELECT *, row_number() OVER w AS rn, lag(lower(address)) OVER w AS prev FROM l
      WINDOW w AS (PARTITION BY user_id, name ORDER BY login_id))
SELECT login_id, user_id, name, address,
       CASE WHEN rn = 1 OR lower(address) IS NOT DISTINCT FROM prev THEN 'ok' ELSE 'error' END AS status
FROM p
"""

_FIELDS = "list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0b\\f\\r]+'), lambda x: x <> '')"

FEED_LINE_PARSE_SQL = f"""
WITH f AS (SELECT line_id, feed, {_FIELDS} AS fields FROM feed_lines),
c AS (
  SELECT *,
         len(fields) = CASE feed WHEN 'users' THEN 3 WHEN 'orders' THEN 3 WHEN 'readings' THEN 2
                                 WHEN 'staff' THEN 4 WHEN 'history' THEN 2 END AS count_ok,
         CASE feed
           WHEN 'users' THEN regexp_full_match(fields[3], '-?[0-9]+') AND try_cast(fields[3] AS BIGINT) IS NOT NULL
           WHEN 'orders' THEN regexp_full_match(fields[3], '-?[0-9]+') AND try_cast(fields[3] AS BIGINT) IS NOT NULL
           WHEN 'readings' THEN regexp_full_match(fields[2], '-?[0-9]+([.][0-9]+)?')
           WHEN 'staff' THEN regexp_full_match(fields[1], '-?[0-9]+') AND try_cast(fields[1] AS BIGINT) IS NOT NULL
                             AND regexp_full_match(fields[4], '-?[0-9]+([.][0-9]+)?')
           WHEN 'history' THEN true END AS num_ok
  FROM f)
SELECT line_id, feed, fields, coalesce(count_ok AND num_ok, false) AS ok,
       CASE WHEN NOT coalesce(count_ok, false) THEN 'field_count'
            WHEN NOT coalesce(num_ok, false) THEN 'bad_number' END AS reason
FROM c
"""

DEPT_RUNNING_AVG_SQL = f"""
WITH f AS (SELECT line_id, {_FIELDS} AS fl FROM feed_lines WHERE feed = 'staff'),
v AS (SELECT line_id, fl[3] AS dept, fl[4]::DOUBLE AS salary FROM f
      WHERE len(fl) = 4 AND regexp_full_match(fl[1], '-?[0-9]+') AND try_cast(fl[1] AS BIGINT) IS NOT NULL
        AND regexp_full_match(fl[4], '-?[0-9]+([.][0-9]+)?'))
SELECT line_id, dept, salary,
       avg(salary) OVER (PARTITION BY dept ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS avg_salary
FROM v
"""

_HISTORY = f"""
f AS (SELECT line_id, {_FIELDS} AS fl FROM feed_lines WHERE feed = 'history'),
v AS (SELECT line_id, fl[1] AS "user", fl[2] AS value FROM f WHERE len(fl) = 2)
"""

VALUE_HISTORY_FINAL_SQL = f"""
WITH {_HISTORY}
SELECT "user", list(value ORDER BY last_id DESC) AS history
FROM (SELECT "user", value, max(line_id) AS last_id FROM v GROUP BY 1, 2)
GROUP BY "user"
"""

VALUE_HISTORY_PER_USER_SQL = f"""
WITH {_HISTORY}
SELECT a.line_id, a."user", a.value,
       (SELECT list(value ORDER BY last_id DESC) FROM (
          SELECT b.value, max(b.line_id) AS last_id FROM v b
          WHERE b."user" = a."user" AND b.line_id <= a.line_id GROUP BY b.value)) AS history
FROM v a
"""


def _requests(spark, base_dir):
    session.configure(spark)
    return read_table(spark, base_dir, "requests")


def _logins(spark, base_dir, cols=None, with_user=False):
    """Distinct logins; copies sharing a login id are identical rows, so projection and
    filter run before the de-duplication."""
    session.configure(spark)
    logins = read_table(spark, base_dir, "logins")
    if cols is not None:
        logins = logins.select(*cols)
    if with_user:
        logins = logins.where(F.col("user_id").isNotNull())
    return distinct_by(logins, ["login_id"])


def _distinct_requests(spark, base_dir, cols, with_user=False):
    req = _requests(spark, base_dir).select(*cols)
    if with_user:
        req = req.where(F.col("user_id").isNotNull())
    return distinct_by(req, ["req_id"])


def request_blocklist_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests of users not on the block list (rows with no user are kept).

    The block list is applied with an anti join; Spark sends it to all tasks where its size
    in bytes allows.
    """
    blocked = read_table(spark, base_dir, "blocked_users").select("user_id").distinct()
    requests = _requests(spark, base_dir)
    return requests.join(blocked, "user_id", "left_anti").select(*requests.columns)


def request_dedup_by_user_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """One request per (user, URL) -- the earliest arrival -- with nulls grouped together."""
    req = _requests(spark, base_dir)
    best = req.groupBy("user_id", "url").agg(
        F.min_by(F.struct("req_id", "req_ms"), F.col("req_id")).alias("_r"))
    return best.select(F.col("_r.req_id").alias("req_id"), "user_id", "url", F.col("_r.req_ms").alias("req_ms"))


def request_url_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prefix, substring, pattern and case-blind host tags per distinct request."""
    req = distinct_by(_requests(spark, base_dir).select("req_id", "url").where(F.col("url").isNotNull()),
                      ["req_id"])
    host = records.url_host(F.col("url"))
    return req.select(
        "req_id",
        F.col("url").startswith("https://").alias("https"),
        host.alias("host"),
        F.lower("url").contains("/search").alias("is_search"),
        F.col("url").like("%/api/v_/%").alias("api_v2"),
        F.coalesce(F.lower(host) == F.lit("shop.example"), F.lit(False)).alias("shop"),
    )


def union_activity_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins and requests as one activity stream, every row kept."""
    session.configure(spark)
    logins = read_table(spark, base_dir, "logins").select(
        F.lit("login").alias("kind"), F.col("login_id").alias("src_id"), "user_id",
        F.col("login_ms").alias("ts_ms"))
    requests = _requests(spark, base_dir).select(
        F.lit("request").alias("kind"), F.col("req_id").alias("src_id"), "user_id",
        F.col("req_ms").alias("ts_ms"))
    return logins.unionByName(requests)


USER_ACTIVITY_DAILY_SQL = """
WITH a AS (
  SELECT user_id, login_ms AS ms, 'l' AS kind, 0.0 AS spend FROM (SELECT DISTINCT login_id, user_id, login_ms FROM logins)
  UNION ALL SELECT user_id, req_ms, 'r', 0.0 FROM (SELECT DISTINCT req_id, user_id, req_ms FROM requests)
  UNION ALL SELECT user_id, ev_ms, 'o', coalesce(item.price * item.num, 0)
            FROM (SELECT DISTINCT order_id, user_id, ev_ms, item FROM order_events))
SELECT user_id, CAST(make_timestamp(ms * 1000) AS DATE) AS day, count(*) FILTER (kind = 'l')::BIGINT AS logins,
       count(*) FILTER (kind = 'r')::BIGINT AS requests, count(*) FILTER (kind = 'o')::BIGINT AS orders,
       sum(spend)::DOUBLE AS spend, min(ms) AS first_ms, max(ms) AS last_ms
FROM a WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def user_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins, requests, orders and spend of every user and UTC day with any of them.

    The three inputs are stacked and grouped once, so a busy user is summed before the
    shuffle and a user known to one input only is kept.
    """
    def events(kind: str, rows: DataFrame, ms: str, spend=F.lit(0.0)) -> DataFrame:
        return rows.select("user_id", F.col(ms).alias("ms"), F.lit(kind).alias("kind"), spend.alias("spend"))

    orders = distinct_by(read_table(spark, base_dir, "order_events").select("order_id", "user_id", "ev_ms", "item")
                         .where("user_id IS NOT NULL"), ["order_id"])
    rows = (events("login", _logins(spark, base_dir, ["login_id", "user_id", "login_ms"], with_user=True), "login_ms")
            .unionAll(events("request", _distinct_requests(spark, base_dir, ["req_id", "user_id", "req_ms"], with_user=True), "req_ms"))
            .unionAll(events("order", orders, "ev_ms",
                             F.coalesce(F.col("item.price") * F.col("item.num"), F.lit(0.0)))))
    day = F.date_from_unix_date(F.floor(F.col("ms") / 86_400_000).cast("int"))
    return rows.groupBy("user_id", day.alias("day")).agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in ("login", "request", "order")],
        F.sum("spend").alias("spend"), F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"))


def cogroup_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the sorted login IPs and request URLs side by side (empty when absent).

    A tagged union grouped once by user: both sides share one shuffle.
    """
    logins = _logins(spark, base_dir, ["login_id", "user_id", "ip"], with_user=True).select(
        "user_id", F.col("ip").alias("_ip"), F.lit(None).cast("string").alias("_url"))
    requests = _distinct_requests(spark, base_dir, ["req_id", "user_id", "url"], with_user=True).select(
        "user_id", F.lit(None).cast("string").alias("_ip"), F.col("url").alias("_url"))
    both = logins.unionByName(requests)
    return both.groupBy("user_id").agg(
        F.sort_array(F.collect_list("_ip")).alias("ips"),
        F.sort_array(F.collect_list("_url")).alias("urls"))


def micro_batch_stream_join(spark: SparkSession, base_dir: str, batch_ms: int = MICRO_BATCH_MS) -> DataFrame:
    """Logins and requests of the same user arriving in the same micro-batch."""
    logins = _logins(spark, base_dir, ["login_id", "user_id", "login_ms"], with_user=True).select(
        "login_id", "user_id", F.floor(F.col("login_ms") / batch_ms).cast("long").alias("batch_id"))
    requests = _distinct_requests(spark, base_dir, ["req_id", "user_id", "req_ms"], with_user=True).select(
        "req_id", "user_id", F.floor(F.col("req_ms") / batch_ms).cast("long").alias("batch_id"))
    return logins.join(requests, ["batch_id", "user_id"], "inner").select(
        "batch_id", "user_id", "login_id", "req_id")


def user_ip_address_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, IP -> address of the latest login from it, and the latest login's address.

    Reduced per (user, ip) first, so the per-user step only sees one row per distinct IP.
    """
    logins = read_table(spark, base_dir, "logins").select("user_id", "ip", "address", "login_id")
    per_ip = logins.groupBy("user_id", "ip").agg(
        F.max_by("address", "login_id").alias("_addr"), F.max("login_id").alias("_last"))
    return per_ip.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("ip", "_addr"))).alias("ip_map"),
        F.array_sort(F.collect_list("ip")).alias("ips"),
        F.max_by("_addr", "_last").alias("last_address"))


def login_address_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag logins whose address differs, ignoring case, from the key's previous login."""
    logins = _logins(spark, base_dir, ["login_id", "user_id", "name", "address"])
    prev = running(logins, ["user_id", "name"], "login_id",
                   [Running("_prev", "last", F.struct(fold_case(F.col("address")).alias("a")), inclusive=False)])
    status = (F.when(F.col("_prev").isNull(), "ok")
              .when(fold_case(F.col("address")).eqNullSafe(F.col("_prev.a")), "ok")
              .otherwise("error"))
    return prev.select("login_id", "user_id", "name", "address", status.alias("status"))


def _feed(spark: SparkSession, base_dir: str, feed: str | None = None) -> DataFrame:
    session.configure(spark)
    lines = read_table(spark, base_dir, "feed_lines")
    if feed is not None:
        lines = lines.where(F.col("feed") == feed)
    return records.parse_feed_lines(lines)


def feed_line_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate feed lines against their layouts.

    The parse is written once; accepted lines are then written as typed records, one table
    per feed, and rejected lines are quarantined with their reason.  Returns the parse.
    """
    out = session.work_dir(spark, "feed_parse")
    _feed(spark, base_dir).select("line_id", "feed", "line", "fields", "ok", "reason").write.parquet(
        f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    for feed in records.FEED_LAYOUTS:
        records.feed_records(parsed, feed).write.parquet(f"{out}/accepted/{feed}")
    parsed.where(~F.col("ok")).select("line_id", "feed", "line", "reason").write.parquet(f"{out}/rejected")
    return parsed.select("line_id", "feed", "fields", "ok", "reason")


def dept_running_avg_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid staff line, its department's running average salary in line order."""
    f = F.col("fields")
    # A staff line needs four fields, an id of any length and a salary.
    staff = (_feed(spark, base_dir, "staff")
             .where((F.size(f) == 4) & F.get(f, F.lit(0)).rlike(records.INTEGER_PATTERN)
                    & F.get(f, F.lit(3)).rlike(records.NUMBER_PATTERN))
             .select("line_id", F.get(f, F.lit(2)).alias("dept"), F.get(f, F.lit(3)).cast("double").alias("salary")))
    r = running(staff, ["dept"], "line_id", [Running("_n", "count", F.col("salary")),
                                             Running("_s", "sum", F.col("salary"))])
    return r.select("line_id", "dept", "salary", (F.col("_s") / F.col("_n")).alias("avg_salary"))


def value_history_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid history line, the distinct values its user sent so far, newest first."""
    hist = records.feed_records(_feed(spark, base_dir, "history"), "history").select("line_id", "user", "value")
    return running_history(hist, "user", "line_id", "value")


def value_history_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's distinct values ordered by latest occurrence, newest first.

    Reduced to one row per (user, value) before the per-user list is built, so the list
    holds distinct values only.
    """
    hist = records.feed_records(_feed(spark, base_dir, "history"), "history")
    last = hist.groupBy("user", "value").agg(F.max("line_id").alias("_last"))
    return last.groupBy("user").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("_last").alias("k"), "value")), asc=False),
                    lambda s: s["value"]).alias("history"))
