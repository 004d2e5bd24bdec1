"""Time-based joins of two keyed streams (batch forms).

Every join carries the time bucket or window in its equi-join keys, so the work per key is
proportional to the pairs that can match, never to all pairs of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtable.functions.time import floor_to
from flowtable.operators.windows import session_ids, window_starts


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal ``key`` and ``lower <= right_time - left_time <= upper`` (inclusive).

    Right rows are bucketed by ``floor(time / width)``; each left row is exploded into the
    (at most two) buckets its interval touches, so the equi-join on (key, bucket) followed
    by the exact range test finds each pair exactly once.
    """
    if lower_ms > upper_ms:
        raise ValueError("lower bound exceeds upper bound")
    width = max(1, upper_ms - lower_ms)
    lb = F.floor((F.col(left_time) + F.lit(lower_ms)) / width).cast("long")
    ub = F.floor((F.col(left_time) + F.lit(upper_ms)) / width).cast("long")
    l2 = left.where(F.col(key).isNotNull()).withColumn("_bucket", F.explode(F.sequence(lb, ub)))
    r2 = right.where(F.col(key).isNotNull()).withColumn(
        "_bucket", F.floor(F.col(right_time) / width).cast("long"))
    cond = [l2[key] == r2[key], l2["_bucket"] == r2["_bucket"],
            r2[right_time] >= l2[left_time] + F.lit(lower_ms),
            r2[right_time] <= l2[left_time] + F.lit(upper_ms)]
    return l2.join(r2, cond, "inner").drop(l2["_bucket"]).drop(r2["_bucket"]).drop(r2[key])


def window_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """Pairs with equal ``key`` whose times share a window; a pair sharing several sliding
    windows appears once per window.  Adds ``_wstart`` (epoch ms)."""
    slide_ms = slide_ms or size_ms

    def tag(df, t):
        df = df.where(F.col(key).isNotNull() & F.col(t).isNotNull())
        if slide_ms == size_ms:
            return df.withColumn("_wstart", floor_to(F.col(t), size_ms))
        return df.withColumn("_wstart", F.explode(window_starts(F.col(t), size_ms, slide_ms)))

    return tag(left, left_time).join(tag(right, right_time), [key, "_wstart"], "inner")


def session_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                 gap_ms: int, left_id: str, right_id: str,
                 rows_per_chunk: int | None = None) -> DataFrame:
    """Pairs of a left and a right row of the same key in one session, where sessions are
    formed over the union of both sides' times (a gap above ``gap_ms`` starts a new one).

    Returns ``key, _session_start (ms), left_id, right_id`` plus no other columns; join the
    sides back for more.
    """
    l_t = left.where(F.col(key).isNotNull()).select(
        key, F.col(left_time).alias("_t"), F.lit("L").alias("_side"), F.col(left_id).alias("_id"))
    r_t = right.where(F.col(key).isNotNull()).select(
        key, F.col(right_time).alias("_t"), F.lit("R").alias("_side"), F.col(right_id).alias("_id"))
    both = l_t.unionByName(r_t)
    sess = session_ids(both, [key], "_t", gap_ms, rows_per_chunk)
    # Both sides come from the same (key, session) exchange, which Spark reuses.
    sess = sess.withColumn("_session_start", F.min("_t").over(Window.partitionBy(key, "_session")))
    ls = sess.where(F.col("_side") == "L").select(key, "_session", "_session_start", F.col("_id").alias(left_id))
    rs = sess.where(F.col("_side") == "R").select(key, "_session", F.col("_id").alias(right_id))
    pairs = ls.join(rs, [key, "_session"], "inner")
    return pairs.select(key, "_session_start", left_id, right_id)
