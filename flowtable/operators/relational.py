"""Relational helpers that need more than one Spark call: top-k with ranks, best-value
pivots and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], cols: list[str],
          rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit(k)`` is planned as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition, so no full sort or shuffle of the input happens; the
    rank is numbered over those ``k`` rows only.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *cols)


def pivot_best(df: DataFrame, key: str, pivot_col: str, value_col: str,
               values: list[str]) -> DataFrame:
    """One row per ``key`` with a column per listed ``values`` holding the greatest value.

    Listing the pivot values up front avoids the extra job that discovers them.
    """
    listed = df.where(F.col(pivot_col).isin(values))
    return listed.groupBy(key).pivot(pivot_col, values).agg(F.max(value_col))


def rank_by_value(df: DataFrame, key: str, value: str, tiebreak: str, range_width: float | None = None) -> DataFrame:
    """Rank rows within ``key`` by ``value`` descending, then ``tiebreak`` ascending.

    Adds ``row_no``, ``rank``, ``dense_rank``, ``prev_value``, ``next_value``, ``rows_sum``
    (own value plus the next row's), ``key_sum`` and, when ``range_width`` is given,
    ``range_sum`` (sum of values ``v'`` with ``value - range_width <= v' <= value``).

    Ordering windows run over the table of distinct values per key (one row per key and
    value, with its count), whose size is bounded by the number of distinct values, not by
    the rows; the only row-level window is within one (key, value) tie group.  A key
    holding most of the rows is therefore not sent to a single task.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    desc = Window.partitionBy(key).orderBy(F.col(value).desc())
    cols = [
        key, value,
        (F.coalesce(F.sum("_n").over(desc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_higher"),
        F.row_number().over(desc).alias("dense_rank"),
        F.lag(value).over(desc).alias("_prev_distinct"),
        F.lead(value).over(desc).alias("_next_distinct"),
        F.sum(F.col(value) * F.col("_n")).over(Window.partitionBy(key)).alias("key_sum"),
    ]
    if range_width is not None:
        cols.append(F.sum(F.col(value) * F.col("_n")).over(desc.rangeBetween(Window.currentRow, range_width))
                    .alias("range_sum"))
    distinct = counts.select(*cols)
    tie = Window.partitionBy(key, value).orderBy(F.col(tiebreak).asc())
    rows = df.select("*", F.row_number().over(tie).alias("_pos"),
                     F.count(F.lit(1)).over(Window.partitionBy(key, value)).alias("_tie_n"))
    joined = rows.join(distinct, [key, value], "inner")
    next_value = F.when(F.col("_pos") < F.col("_tie_n"), F.col(value)).otherwise(F.col("_next_distinct"))
    return joined.select(
        *df.columns,
        (F.col("_higher") + F.col("_pos")).cast("int").alias("row_no"),
        (F.col("_higher") + 1).cast("int").alias("rank"),
        F.col("dense_rank").cast("int").alias("dense_rank"),
        F.when(F.col("_pos") > 1, F.col(value)).otherwise(F.col("_prev_distinct")).alias("prev_value"),
        next_value.alias("next_value"),
        (F.col(value) + F.coalesce(next_value, F.lit(0.0))).alias("rows_sum"),
        "key_sum",
        *(["range_sum"] if range_width is not None else []),
    )
