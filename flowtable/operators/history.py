"""Distinct-value histories per key in arrival order, newest first.

For a row at order ``t`` the history is the key's distinct values with order ``<= t``,
sorted by their latest occurrence, newest first (a repeated value moves to the front).

A running ``collect_list`` per key costs time quadratic in the key's row count.  Here the
order is cut into chunks of about ``rows_per_chunk`` rows: inside a chunk the history is
the running list of that chunk's own values; values from earlier chunks are carried as one
list per (key, chunk) -- its size is bounded by the key's distinct values, and only chunks
in which the key has rows get one -- and appended after the in-chunk values they do not
repeat.  Work per row is bounded by the chunk size
plus the number of distinct values, and a hot key is spread over its chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtable.operators.scan import chunk_cuts, chunk_order, with_place

DEFAULT_HISTORY_CHUNK = 4096


def running_history(df: DataFrame, key: str, order_col: str, value_col: str,
                    rows_per_chunk: int = DEFAULT_HISTORY_CHUNK) -> DataFrame:
    """Add ``history`` (array of distinct values, newest first) to every row."""
    tagged = with_place(df, [key], order_col, chunk_cuts(df, order_col, rows_per_chunk))
    carried = carried_values(tagged, order_col, value_col).groupBy("_place").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("last", "value")), asc=False), lambda s: s["value"]).alias("_carried"))

    inner = Window.partitionBy("_place").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    within = tagged.withColumn("_within", F.array_distinct(F.reverse(F.collect_list(value_col).over(inner))))
    joined = within.join(carried, "_place", "left")
    history = F.when(F.col("_carried").isNull(), F.col("_within")).otherwise(
        F.concat(F.col("_within"), F.filter("_carried", lambda v: ~F.array_contains(F.col("_within"), v))))
    return joined.select(*df.columns, history.alias("history"))


def carried_values(tagged: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """``_place, value, last``: the values that each place of a key inherits from the key's
    earlier places, with their latest order there.

    A value is carried up to the place where it occurs next, through the places that the key
    has rows in and no others.
    """
    latest = tagged.groupBy("_place", F.col(value_col).alias("value")).agg(F.max(order_col).alias("last"))
    by_chunk = chunk_order(["key"])
    places = latest.select("_place").distinct().select(
        "_place", F.struct("_place.k0", F.row_number().over(by_chunk).alias("n")).alias("nth"),
        F.count("*").over(Window.partitionBy("_place.k0")).alias("places"))
    again = Window.partitionBy("_place.k0", "value").orderBy("_place.chunk")
    spans = latest.join(places, "_place").withColumn("until", F.coalesce(F.lead("nth.n").over(again), "places"))
    later = spans.where("nth.n < until").select(
        "value", "last", F.col("nth.k0").alias("k0"), F.explode(F.expr("sequence(nth.n + 1, int(until))")).alias("n"))
    return later.select("value", "last", F.struct("k0", "n").alias("nth")).join(places, "nth").select("_place", "value", "last")
