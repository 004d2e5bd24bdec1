"""Record-level parsing and validation: whitespace-separated feed lines, URL tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.functions.text import fields

# Integer: optional minus and ASCII digits (range is checked with a 64-bit cast).
INTEGER_PATTERN = "^-?[0-9]+\\z"
# Number: an integer with an optional dot followed by digits.
NUMBER_PATTERN = "^-?[0-9]+([.][0-9]+)?\\z"

# Layout per feed: (field count, {1-based position: "int" | "num"}).
FEED_LAYOUTS = {
    "users": (3, {3: "int"}),
    "orders": (3, {3: "int"}),
    "readings": (2, {2: "num"}),
    "staff": (4, {1: "int", 4: "num"}),
    "history": (2, {}),
}


def is_integer(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def is_number(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN) & F.substring_index(c, ".", 1).try_cast("bigint").isNotNull()


def parse_feed_lines(lines: DataFrame, feed_col: str = "feed", line_col: str = "line") -> DataFrame:
    """Add ``fields``, ``ok`` and ``reason`` (``field_count`` or ``bad_number``)."""
    df = lines.withColumn("fields", fields(F.col(line_col)))
    count_ok = F.lit(False)
    numbers_ok = F.lit(False)
    for feed, (n, checks) in FEED_LAYOUTS.items():
        is_feed = F.col(feed_col) == feed
        count_ok = F.when(is_feed, F.size("fields") == n).otherwise(count_ok)
        cond = F.lit(True)
        for pos, kind in checks.items():
            value = F.get(F.col("fields"), pos - 1)
            cond = cond & (is_integer(value) if kind == "int" else is_number(value))
        numbers_ok = F.when(is_feed, cond).otherwise(numbers_ok)
    count_ok = F.coalesce(count_ok, F.lit(False))
    numbers_ok = F.coalesce(numbers_ok, F.lit(False))
    return df.withColumn("ok", count_ok & numbers_ok).withColumn(
        "reason", F.when(~count_ok, "field_count").when(~numbers_ok, "bad_number"))


def feed_records(parsed: DataFrame, feed: str) -> DataFrame:
    """Typed records of the accepted lines of one feed."""
    f = parsed.where((F.col("feed") == feed) & F.col("ok"))

    def g(i: int) -> Column:
        return F.get(F.col("fields"), i)

    if feed == "users":
        return f.select("line_id", g(0).alias("user_id"), g(1).alias("name"), g(2).cast("long").alias("ms"))
    if feed == "orders":
        return f.select("line_id", g(0).alias("user_id"), g(1).alias("product"), g(2).cast("long").alias("ms"))
    if feed == "readings":
        return f.select("line_id", g(0).alias("key"), g(1).cast("double").alias("value"))
    if feed == "staff":
        return f.select("line_id", g(0).cast("long").alias("id"), g(1).alias("name"), g(2).alias("dept"),
                        g(3).cast("double").alias("salary"))
    if feed == "history":
        return f.select("line_id", g(0).alias("user"), g(1).alias("value"))
    raise ValueError(f"unknown feed {feed!r}")


def url_host(url: Column) -> Column:
    """Lower-cased text after the first '://' up to the next '/', '?' or the end."""
    return F.when(F.instr(url, "://") > 0, F.lower(F.regexp_extract(url, "://([^/?]*)", 1)))
