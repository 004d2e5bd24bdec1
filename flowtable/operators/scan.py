"""Skew-safe running aggregates (prefix scans) per key in a total order.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one task, so a key
holding a third of the data becomes a single straggler, and a window with no key runs on
one task.  ``running`` splits each key's order into chunks of roughly ``rows_per_chunk`` rows instead:

1. every row gets its *place*: its key and the chunk that its order value falls into, where
   quantiles of the order column part the chunks;
2. a grouped aggregate gives each place its partial aggregate (map-side combined);
3. a window over that small table carries the aggregate of all earlier chunks;
4. a window per place gives the within-chunk running value, which is combined with the
   carried value after a join on the place.  The place is a struct and so never null itself,
   which makes null keys join by plain equality and the rows move through one exchange only.

Supported kinds are ``count`` (non-null values), ``sum``, ``min``, ``max`` and ``last``
(the value of the latest row in the frame, nulls included).  Frames are either inclusive
(rows up to and including the current one) or exclusive (strictly earlier rows).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``kind`` of ``expr``."""

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


def _partial(kind: str, c: Column) -> Column:
    if kind == "count":
        return F.count(c)
    if kind == "sum":
        return F.sum(c)
    if kind == "min":
        return F.min(c)
    if kind == "max":
        return F.max(c)
    raise ValueError(kind)


def _merge(kind: str, c: Column) -> Column:
    """Aggregate of partial aggregates."""
    return F.sum(c) if kind == "count" else _partial(kind, c)


def _combine(kind: str, earlier: Column, within: Column) -> Column:
    if kind == "count":
        return F.coalesce(earlier, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "sum":
        return (F.when(earlier.isNull(), within).when(within.isNull(), earlier)
                .otherwise(earlier + within))
    if kind == "min":
        return F.least(earlier, within)
    if kind == "max":
        return F.greatest(earlier, within)
    if kind == "last":
        return F.coalesce(within, earlier)
    raise ValueError(kind)


def chunk_cuts(df: DataFrame, order_col: str, rows_per_chunk: int) -> list[float]:
    """Ascending values that part the rows, in order of ``order_col``, into chunks of about
    ``rows_per_chunk`` rows, however unevenly the values lie."""
    chunks = math.ceil(df.count() / max(1, rows_per_chunk))
    if chunks < 2:
        return []
    shares = [i / chunks for i in range(1, chunks)]
    cuts = df.agg(F.percentile_approx(order_col, shares, max(10_000, 10 * chunks))).first()[0]
    return sorted({float(c) for c in cuts or []})


def with_place(df: DataFrame, keys: list[str], order_col: str, cuts: list[float]) -> DataFrame:
    """Add ``_place``, the struct of a row's ``keys`` (fields ``k0``, ``k1``, ...) and its
    ``chunk`` between ``cuts``.  Rows without an order value come first, in a chunk of their own."""
    chunk = F.lit(0)
    if cuts:
        df = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=order_col, outputCol="_bucket",
                        handleInvalid="keep").transform(df)
        chunk = F.col("_bucket").cast("int")
    chunk = F.when(F.col(order_col).isNull(), -1).otherwise(chunk)
    place = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], chunk.alias("chunk"))
    return df.withColumn("_place", place).drop("_bucket")


def chunk_order(keys: list[str]) -> WindowSpec:
    """The places of each key in order of their chunks."""
    return Window.partitionBy(*[F.col(f"_place.k{i}") for i in range(len(keys))]).orderBy("_place.chunk")


def running(df: DataFrame, keys: list[str], order_col: str, specs: list[Running],
            rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, cuts: list[float] | None = None) -> DataFrame:
    """Add one column per spec holding the running aggregate over the rows of the same key
    (all rows when ``keys`` is empty) in ``order_col`` order.  ``order_col`` must be an
    integral column that is unique within a key (ties share a chunk, so frames that treat
    tied rows alike stay exact).  ``cuts`` = ``chunk_cuts(...)`` of the input may be
    passed in when several scans share one input, to skip recomputing it."""
    tagged = with_place(df, keys, order_col, chunk_cuts(df, order_col, rows_per_chunk) if cuts is None else cuts)
    for i, s in enumerate(specs):
        tagged = tagged.withColumn(f"_v{i}", s.expr)

    # Partial aggregate per place; "last" keeps the value of the chunk's latest row.
    parts = []
    for i, s in enumerate(specs):
        if s.kind == "last":
            parts.append(F.max_by(F.struct(F.col(f"_v{i}").alias("v")), F.col(order_col)).alias(f"_p{i}"))
        else:
            parts.append(_partial(s.kind, F.col(f"_v{i}")).alias(f"_p{i}"))
    per_chunk = tagged.groupBy("_place").agg(*parts)

    before = chunk_order(keys).rowsBetween(Window.unboundedPreceding, -1)
    carried_cols = []
    for i, s in enumerate(specs):
        if s.kind == "last":
            carried_cols.append(F.last(f"_p{i}").over(before).getField("v").alias(f"_c{i}"))
        else:
            carried_cols.append(_merge(s.kind, F.col(f"_p{i}")).over(before).alias(f"_c{i}"))
    carried = per_chunk.select("_place", *carried_cols)

    inner = Window.partitionBy("_place").orderBy(order_col)
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    strictly = inner.rowsBetween(Window.unboundedPreceding, -1)
    within_cols = []
    for i, s in enumerate(specs):
        frame = upto if s.inclusive else strictly
        if s.kind == "last":
            within_cols.append(F.last(F.struct(F.col(f"_v{i}").alias("v"))).over(frame)
                               .getField("v").alias(f"_w{i}"))
            within_cols.append(F.count(F.lit(1)).over(frame).alias(f"_n{i}"))
        else:
            within_cols.append(_partial(s.kind, F.col(f"_v{i}")).over(frame).alias(f"_w{i}"))
    within = tagged.select("*", *within_cols)

    joined = within.join(carried, "_place", "left")
    out_cols = [within[c] for c in df.columns]
    for i, s in enumerate(specs):
        if s.kind == "last":
            value = F.when(F.col(f"_n{i}") > 0, F.col(f"_w{i}")).otherwise(F.col(f"_c{i}"))
        else:
            value = _combine(s.kind, F.col(f"_c{i}"), F.col(f"_w{i}"))
        out_cols.append(value.alias(s.name))
    return joined.select(*out_cols)
