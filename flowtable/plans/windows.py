"""Event-time window jobs over ``key_events`` and time joins of logins with orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable import session
from flowtable.functions.time import local_text, ms_to_ts
from flowtable.operators import joins, windows
from flowtable.operators.slices import sliding_counts
from flowtable.tables import distinct_by, read_table

KEY = ["ev_key"]

TUMBLING_SQL = """
SELECT ev_key, epoch_ms(s) AS window_start, epoch_ms(s + 5000) AS window_end,
       count(*)::BIGINT AS events, sum(val) AS val_sum
FROM (SELECT *, (ev_ms // 5000) * 5000 AS s FROM key_events WHERE ev_ms IS NOT NULL)
GROUP BY ev_key, s
"""

SLIDING_SQL = """
SELECT ev_key, epoch_ms(s) AS window_start, epoch_ms(s + 4000) AS window_end,
       count(*)::BIGINT AS events, sum(val) AS val_sum
FROM (SELECT *, unnest(generate_series(((ev_ms - 2000) // 2000) * 2000, (ev_ms // 2000) * 2000, 2000)) AS s
      FROM key_events WHERE ev_ms IS NOT NULL)
GROUP BY ev_key, s
"""

SLIDING_INVERSE_SQL = """
SELECT ev_key, epoch_ms(e - 5000) AS window_start, epoch_ms(e) AS window_end, count(*)::BIGINT AS events
FROM (SELECT *, unnest(generate_series((ev_ms // 3000 + 1) * 3000, ((ev_ms + 5000) // 3000) * 3000, 3000)) AS e
      FROM key_events WHERE ev_ms IS NOT NULL)
GROUP BY ev_key, e
"""

SESSION_SQL = """
WITH f AS (
  SELECT ev_key, ev_ms, val,
         CASE WHEN lag(ev_ms) OVER (PARTITION BY ev_key ORDER BY ev_ms, seq) IS NULL
                OR ev_ms - lag(ev_ms) OVER (PARTITION BY ev_key ORDER BY ev_ms, seq) > 5000
              THEN 1 ELSE 0 END AS new_session, seq
  FROM key_events WHERE ev_ms IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY ev_key ORDER BY ev_ms, seq) AS sid FROM f)
SELECT ev_key, epoch_ms(min(ev_ms)) AS session_start, epoch_ms(max(ev_ms) + 5000) AS session_end,
       count(*)::BIGINT AS events, sum(val) AS val_sum
FROM s GROUP BY ev_key, sid
"""

WINDOW_COUNT_ALL_SQL = """
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 5000) AS window_end, count(*)::BIGINT AS events
FROM (SELECT (ev_ms // 5000) * 5000 AS s FROM key_events WHERE ev_ms IS NOT NULL)
GROUP BY s
"""

WINDOW_RUNNING_TOTAL_SQL = """
SELECT ev_key, epoch_ms(s) AS window_start, n AS window_events,
       sum(n) OVER (PARTITION BY ev_key ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS total_events
FROM (SELECT ev_key, (ev_ms // 5000) * 5000 AS s, count(*)::BIGINT AS n
      FROM key_events WHERE ev_ms IS NOT NULL GROUP BY 1, 2)
"""

WINDOW_MEMBER_LIST_SQL = """
SELECT epoch_ms(s) AS window_start,
       string_agg(coalesce(ev_key, 'null') || '->' || strftime(epoch_ms(ev_ms), '%H:%M:%S'), '|'
                  ORDER BY ev_ms, seq) AS members
FROM (SELECT *, (ev_ms // 5000) * 5000 AS s FROM key_events WHERE ev_ms IS NOT NULL)
GROUP BY s
"""

_LOGINS_ORDERS = """
l AS (SELECT DISTINCT login_id, user_id, name, login_ms FROM logins WHERE user_id IS NOT NULL),
o AS (SELECT DISTINCT order_id, user_id, item.product AS product, ev_ms FROM order_events
      WHERE user_id IS NOT NULL)
"""

INTERVAL_JOIN_SQL = f"""
WITH {_LOGINS_ORDERS}
SELECT l.user_id, l.login_id, o.order_id, l.name, o.product, greatest(l.login_ms, o.ev_ms) AS ts_ms
FROM l JOIN o ON l.user_id = o.user_id AND o.ev_ms - l.login_ms BETWEEN -2000 AND 2000
"""

TUMBLING_JOIN_SQL = f"""
WITH {_LOGINS_ORDERS}
SELECT l.user_id, epoch_ms((l.login_ms // 5000) * 5000) AS window_start, l.login_id, o.order_id
FROM l JOIN o ON l.user_id = o.user_id AND l.login_ms // 5000 = o.ev_ms // 5000
"""

SLIDING_JOIN_SQL = f"""
WITH {_LOGINS_ORDERS},
lw AS (SELECT *, unnest(generate_series(((login_ms - 2000) // 2000) * 2000, (login_ms // 2000) * 2000, 2000)) AS s FROM l),
ow AS (SELECT *, unnest(generate_series(((ev_ms - 2000) // 2000) * 2000, (ev_ms // 2000) * 2000, 2000)) AS s FROM o)
SELECT lw.user_id, epoch_ms(lw.s) AS window_start, lw.login_id, ow.order_id
FROM lw JOIN ow ON lw.user_id = ow.user_id AND lw.s = ow.s
"""

SESSION_JOIN_SQL = f"""
WITH {_LOGINS_ORDERS},
t AS (SELECT user_id, login_ms AS ts, 'L' AS side, login_id AS id FROM l
      UNION ALL SELECT user_id, ev_ms, 'R', order_id FROM o),
f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, side, id) > 2000
                     OR lag(ts) OVER (PARTITION BY user_id ORDER BY ts, side, id) IS NULL THEN 1 ELSE 0 END AS ns
      FROM t),
s AS (SELECT *, sum(ns) OVER (PARTITION BY user_id ORDER BY ts, side, id) AS sid FROM f),
st AS (SELECT user_id, sid, min(ts) AS s0 FROM s GROUP BY 1, 2)
SELECT a.user_id, epoch_ms(st.s0) AS session_start, a.id AS login_id, b.id AS order_id
FROM s a JOIN s b ON a.user_id = b.user_id AND a.sid = b.sid AND a.side = 'L' AND b.side = 'R'
JOIN st ON st.user_id = a.user_id AND st.sid = a.sid
"""


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, base_dir, "key_events").select("seq", "ev_key", "ev_ms", "val")


def tumbling_window_sum(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    """Per key, count and value sum in fixed event-time windows."""
    return windows.window_aggregate(_events(spark, base_dir), KEY, "ev_ms", size_ms,
                                    windows.count_and_sum("val"))


def sliding_window_fold(spark: SparkSession, base_dir: str, size_ms: int = 4000,
                        slide_ms: int = 2000) -> DataFrame:
    """Per key, count and value sum in overlapping windows."""
    return windows.window_aggregate(_events(spark, base_dir), KEY, "ev_ms", size_ms,
                                    windows.count_and_sum("val"), slide_ms)


def sliding_window_inverse_sum(spark: SparkSession, base_dir: str, size_ms: int = 5000,
                               slide_ms: int = 3000) -> DataFrame:
    """Per key, counts in windows whose ends fall on multiples of the slide.

    Each window adds the slice of time that enters and takes away the one that leaves;
    windows whose count fell to zero give no row.
    """
    counts = sliding_counts(_events(spark, base_dir), KEY, "ev_ms", slide_ms, {"events": (size_ms, 0)})
    return counts.select("ev_key", ms_to_ts(F.col("end_ms") - size_ms).alias("window_start"),
                         ms_to_ts(F.col("end_ms")).alias("window_end"), "events")


def session_window_agg(spark: SparkSession, base_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Per key, sessions closing after a pause longer than ``gap_ms``, with counts and sums."""
    return windows.session_aggregate(_events(spark, base_dir), KEY, "ev_ms", gap_ms,
                                     windows.count_and_sum("val"))


def window_count_all(spark: SparkSession, base_dir: str, size_ms: int = 5000,
                     slide_ms: int = 5000) -> DataFrame:
    """Row count of every window over all keys."""
    return windows.window_aggregate(_events(spark, base_dir), [], "ev_ms", size_ms,
                                    [F.count(F.lit(1)).alias("events")], slide_ms)


def window_with_running_total(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    """Per key and window, the window's count and the key's running total over windows."""
    counts = windows.window_aggregate(_events(spark, base_dir), KEY, "ev_ms", size_ms,
                                      [F.count(F.lit(1)).alias("window_events")])
    return windows.with_running_total(counts, KEY, "window_events", "total_events").select(
        "ev_key", "window_start", "window_events", "total_events")


def window_member_list(spark: SparkSession, base_dir: str, size_ms: int = 5000,
                       zone: str = "UTC") -> DataFrame:
    """Per window over all keys, its members as ``key->HH:mm:ss`` joined by '|'."""
    ev = _events(spark, base_dir)
    entry = F.concat(F.coalesce(F.col("ev_key"), F.lit("null")), F.lit("->"),
                     local_text(spark, ms_to_ts(F.col("ev_ms")), zone, "HH:mm:ss"))
    return windows.member_lists(ev, "ev_ms", "seq", size_ms, entry)


def _logins(spark, base_dir):
    """Distinct logins with a user.  Copies sharing a login id are identical rows, so the
    projection and the null filter run before the de-duplication (and reach the scan)."""
    session.configure(spark)
    logins = read_table(spark, base_dir, "logins").select("login_id", "user_id", "name", "login_ms")
    return distinct_by(logins.where(F.col("user_id").isNotNull()), ["login_id"])


def _orders(spark, base_dir):
    """Distinct orders with a user, projected before de-duplication."""
    orders = read_table(spark, base_dir, "order_events").select(
        "order_id", "user_id", F.col("item.product").alias("product"), "ev_ms")
    return distinct_by(orders.where(F.col("user_id").isNotNull()), ["order_id"])


def interval_join_logins_orders(spark: SparkSession, base_dir: str, lower_ms: int = -2000,
                                upper_ms: int = 2000) -> DataFrame:
    """Each login with the same user's orders within the inclusive time bounds."""
    pairs = joins.interval_join(_logins(spark, base_dir), _orders(spark, base_dir), "user_id",
                                "login_ms", "ev_ms", lower_ms, upper_ms)
    return pairs.select("user_id", "login_id", "order_id", "name", "product",
                        F.greatest("login_ms", "ev_ms").alias("ts_ms"))


def tumbling_window_join(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    """Logins and orders of the same user in the same fixed window."""
    pairs = joins.window_join(_logins(spark, base_dir), _orders(spark, base_dir), "user_id",
                              "login_ms", "ev_ms", size_ms)
    return pairs.select("user_id", ms_to_ts(F.col("_wstart")).alias("window_start"), "login_id", "order_id")


def sliding_window_join(spark: SparkSession, base_dir: str, size_ms: int = 4000,
                        slide_ms: int = 2000) -> DataFrame:
    """Logins and orders of the same user, once per shared sliding window."""
    pairs = joins.window_join(_logins(spark, base_dir), _orders(spark, base_dir), "user_id",
                              "login_ms", "ev_ms", size_ms, slide_ms)
    return pairs.select("user_id", ms_to_ts(F.col("_wstart")).alias("window_start"), "login_id", "order_id")


def session_window_join(spark: SparkSession, base_dir: str, gap_ms: int = 2000) -> DataFrame:
    """Logins and orders of the same user within one activity session over both streams."""
    pairs = joins.session_join(_logins(spark, base_dir), _orders(spark, base_dir), "user_id",
                               "login_ms", "ev_ms", gap_ms, "login_id", "order_id")
    return pairs.select("user_id", ms_to_ts(F.col("_session_start")).alias("session_start"),
                        "login_id", "order_id")
