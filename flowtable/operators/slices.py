"""Sliding counts by slices: each slice is added to a window as it enters and taken away as it leaves."""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sliding_counts(rows: DataFrame, keys: list[str], ms_col: str, slide_ms: int, frames: dict[str, tuple[int, int]]) -> DataFrame:
    """Rows per key in windows that move on by ``slide_ms``, each row counted once.

    ``frames`` names the counts: ``(older, newer)`` counts the rows from ``older`` ms before a
    window's end to ``newer`` ms before it.  Windows end on multiples of ``slide_ms``.  There
    is one row for each key and ``end_ms`` that holds any row.  Rows without a time are left out.

    Rows are first counted by slices, whose width divides all bounds.  A slice then changes
    a count twice, and the running sum of these changes is the count of every window.  Its
    length is bounded by the time that the rows span, whatever their number.
    """
    width = gcd(slide_ms, *[bound for frame in frames.values() for bound in frame])
    first = F.floor(F.col(ms_col) / width) * width
    slices = rows.where(F.col(ms_col).isNotNull()).groupBy(*keys, first.alias("_slice")).agg(F.count(F.lit(1)).alias("_n"))

    def change(name: str, end: Column, n: Column) -> Column:
        return F.struct(end.cast("long").alias("end_ms"), *[(n if f == name else F.lit(0)).cast("long").alias(f) for f in frames])

    changes = []
    for name, (older, newer) in frames.items():
        enters = F.ceil((F.col("_slice") + width + newer) / slide_ms) * slide_ms
        leaves = (F.floor((F.col("_slice") + older) / slide_ms) + 1) * slide_ms
        seen = enters < leaves  # not so for slices between two windows
        changes += [F.when(seen, change(name, enters, F.col("_n"))), F.when(seen, change(name, leaves, -F.col("_n")))]
    steps = (slices.select(*keys, F.explode(F.array_compact(F.array(*changes))).alias("_c"))
             .groupBy(*keys, "_c.end_ms").agg(*[F.sum(f"_c.{f}").alias(f) for f in frames]))
    order = Window.partitionBy(*keys).orderBy("end_ms")
    counts = steps.select(*keys, "end_ms", (F.lead("end_ms").over(order) - slide_ms).alias("_upto"),
                          *[F.sum(f).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f) for f in frames])
    # Counts hold until the next change; after a key's last one nothing is left.
    held = counts.where(F.greatest(*[F.col(f) for f in frames], F.lit(0)) > 0)
    return held.withColumn("end_ms", F.explode(F.sequence("end_ms", "_upto", F.lit(slide_ms).cast("long")))).drop("_upto")
