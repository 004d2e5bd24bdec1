"""A reproducible shuffle of all rows into equal shards, by arithmetic on row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtable.llm.scratch import saved

ROUNDS = 4
BUCKETS = 4096


def permuted(number: Column, total: Column, seed: int) -> Column:
    """Where the shuffle with ``seed`` puts row ``number`` of ``total``: a permutation.

    A Feistel network permutes the cells of the smallest near-square grid with at least
    ``total`` cells.  A row that lands on one of the spare cells walks on until it lands on
    a cell below ``total``; a walk visits each spare cell once at most.
    """
    high = F.ceil(F.sqrt(total.cast("double"))).cast("long")
    low = F.ceil(total / high).cast("long")

    def network(cell: Column) -> Column:
        def turn(halves: Column, key: Column) -> Column:
            upper = F.pmod(halves["upper"] + F.pmod(F.xxhash64(key, halves["lower"]), high), high)
            return F.struct(upper.alias("upper"),
                            F.pmod(halves["lower"] + F.pmod(F.xxhash64(-key, upper), low), low).alias("lower"))
        start = F.struct(F.pmod(cell, high).alias("upper"), F.floor(cell / high).cast("long").alias("lower"))
        keys = F.array(*[F.lit(seed * ROUNDS + r + 1).cast("long") for r in range(ROUNDS)])
        return F.aggregate(keys, start, turn, lambda h: h["lower"] * high + h["upper"])

    spare, first = high * low - total, network(number)
    walk = F.aggregate(F.sequence(F.lit(1).cast("long"), spare), first,
                       lambda cell, _: F.when(cell < total, cell).otherwise(network(cell)))
    # Hardly any row walks, so a row's cost doesn't depend on the total.
    return F.when(first < total, first).otherwise(walk)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in a shard).

    All rows are numbered in an order that only their values decide, the numbers are
    permuted, and a row's shard and slot are the remainder and quotient of its new number, so
    shard sizes differ by one at most.  The same rows, seed and count always give the same
    result, however the input is cut into files.  Equal rows are counted before they are
    shuffled and get neighbouring numbers.  ``rows`` should hold keys rather than texts.
    Existing ``shard`` and ``slot`` columns are replaced.
    """
    rows = rows.drop("shard", "slot")
    columns = [F.col(f"`{c}`") for c in rows.columns]
    bucket = F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).alias("_bucket")
    counted = saved(rows.groupBy(*columns).agg(F.count("*").alias("_copies")).select("*", bucket), "counted-rows")
    # One row a bucket: at most BUCKETS of them.
    sizes = counted.groupBy("_bucket").agg(F.sum("_copies").alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"),
                          F.sum("_size").over(Window.partitionBy()).alias("_total"))
    within = Window.partitionBy("_bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    numbered = (counted.withColumn("_before", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
                .join(F.broadcast(starts), "_bucket")
                .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1))))
    number = F.col("_start") + F.col("_before") + F.col("_copy")
    placed = numbered.select(*columns, permuted(number, F.col("_total"), seed).alias("_place"))
    return placed.select(*columns, F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("_place") / shards).cast("long").alias("slot"))
