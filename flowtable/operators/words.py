"""Token and word counting.

All counts are planned as explode -> partial aggregate -> shuffle on the word -> final
aggregate, so a very frequent word is pre-counted on the map side and a hot word never
reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.functions.text import ascii_tokens, space_pieces


def tokens(lines: DataFrame, line_col: str = "line", tokenizer=ascii_tokens) -> DataFrame:
    """One row per token of ``line_col`` (column ``word``)."""
    return lines.select(F.explode(tokenizer(F.col(line_col))).alias("word"))


def count_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """``word, count`` with one row per distinct word."""
    return words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, line_col: str = "line", tokenizer=ascii_tokens) -> DataFrame:
    """Occurrences of every token over all lines."""
    return count_words(tokens(lines, line_col, tokenizer))


def lowercase_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Counts of lower-cased pieces split at single spaces."""
    return word_count(lines, line_col, lambda c: space_pieces(c, lowercase=True))


def prefix_word_count(lines: DataFrame, prefix: str, line_col: str = "line") -> DataFrame:
    """Counts of the tokens that start with ``prefix`` (case-sensitive, by code point).

    Tokens are tested, not lines.  The test runs before the shuffle, so only matching
    tokens are exchanged.
    """
    if not prefix:
        raise ValueError("prefix must be non-empty")
    words = tokens(lines, line_col).where(F.col("word").startswith(prefix))
    return count_words(words)


def case_copies_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every token yields an upper-case and a lower-case copy; count the copies."""
    toks = tokens(lines, line_col)
    copies = toks.select(F.explode(F.array(F.upper("word"), F.lower("word"))).alias("word"))
    return count_words(copies)


def ordered_counts(counts: DataFrame) -> DataFrame:
    """Most frequent first, then by word (binary order equals code-point order)."""
    return counts.orderBy(F.col("count").desc(), F.col("word").asc())


def line_metrics() -> list[Column]:
    """Aggregates over a line table with a ``_tokens`` array column, for ``observe``."""
    n = F.size("_tokens")
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(n == 0, 1).otherwise(0)).cast("long").alias("blank_lines"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("tokens"),
        F.sum(F.when(n > 300, 1).otherwise(0)).cast("long").alias("long_lines"),
    ]
