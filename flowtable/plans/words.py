"""Word-count jobs over the lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from flowtable import session
from flowtable.functions.text import ascii_tokens
from flowtable.functions.time import ms_to_ts
from flowtable.operators import words
from flowtable.operators.slices import sliding_counts
from flowtable.sinks.files import write_text
from flowtable.sources.files import read_lines
from flowtable.tables import read_table

# Tokens are maximal runs of non-ASCII-whitespace characters, case kept.
WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\x0b\f\r]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
ORDER BY count DESC, word
"""

LOWERCASE_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(lower(line), ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

PREFIX_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\x0b\f\r]+')) AS word FROM text_lines)
WHERE word <> '' AND starts_with(word, 'qu')
GROUP BY word
"""

TEXT_METRICS_SQL = r"""
WITH toks AS (
  SELECT line_id, list_filter(regexp_split_to_array(line, '[ \t\n\x0b\f\r]+'), lambda x: x <> '') AS t
  FROM text_lines
),
agg AS (
  SELECT count(*)::BIGINT AS lines,
         sum(CASE WHEN len(t) = 0 THEN 1 ELSE 0 END)::BIGINT AS blank_lines,
         sum(len(t))::BIGINT AS tokens,
         sum(CASE WHEN len(t) > 300 THEN 1 ELSE 0 END)::BIGINT AS long_lines
  FROM toks
),
distinct_words AS (SELECT count(DISTINCT w)::BIGINT AS words FROM (SELECT unnest(t) AS w FROM toks))
SELECT lines, blank_lines, tokens, long_lines, words FROM agg, distinct_words
"""

DEFAULT_PREFIX = "qu"


def word_count_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the words of all text lines and write them as text, most frequent first.

    The ordered counts are written as ``word<TAB>count`` lines (a tab never occurs inside a
    token) under a fresh folder of the shared checkpoint root, then read back.
    """
    session.configure(spark)
    lines = read_table(spark, base_dir, "text_lines").select("line")
    counts = words.ordered_counts(words.word_count(lines))
    out = write_text(counts, session.work_dir(spark, "word_counts"), ["word", "count"])
    back = spark.read.text(out).select(
        F.split(F.col("value"), "\t", 2).alias("kv"))
    result = back.select(F.col("kv")[0].alias("word"), F.col("kv")[1].cast("long").alias("count"))
    return words.ordered_counts(result)


def folder_word_count(spark: SparkSession, folder: str, path_glob: str | None = None) -> DataFrame:
    """Occurrences of every word in the text files under ``folder``, and how many files hold it."""
    session.configure(spark)
    lines = read_lines(spark, folder, path_glob)
    per_file = (lines.select("file_path", F.explode(ascii_tokens(F.col("line"))).alias("word"))
                .groupBy("word", "file_path").agg(F.count(F.lit(1)).alias("count")))
    return per_file.groupBy("word").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("files"))


def word_count_lowercase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts after lower-casing each line and splitting it at single spaces."""
    session.configure(spark)
    lines = read_table(spark, base_dir, "text_lines").select("line")
    return words.lowercase_word_count(lines)


def prefix_word_count(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Counts of the tokens that start with ``prefix``."""
    session.configure(spark)
    lines = read_table(spark, base_dir, "text_lines").select("line")
    return words.prefix_word_count(lines, prefix)


def token_case_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the upper- and lower-case copies of every token."""
    session.configure(spark)
    lines = read_table(spark, base_dir, "text_lines").select("line")
    return words.case_copies_count(lines)


def observed_side_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line and token metrics gathered while the word count is written, in one pass.

    Two named observations ride on the counting job: line metrics on the line table and the
    number of distinct words on the grouped result.  Both are filled by the single write.
    """
    session.configure(spark)
    line_obs = Observation("text_line_metrics")
    word_obs = Observation("text_word_metrics")
    lines = (
        read_table(spark, base_dir, "text_lines")
        .select(ascii_tokens(F.col("line")).alias("_tokens"))
        .observe(line_obs, *words.line_metrics())
    )
    counts = words.count_words(lines.select(F.explode("_tokens").alias("word")))
    counts = counts.observe(word_obs, F.count(F.lit(1)).alias("words"))
    write_text(counts, session.work_dir(spark, "observed_word_counts"), ["word", "count"])
    row = {**line_obs.get, **word_obs.get}
    schema = "lines bigint, blank_lines bigint, tokens bigint, long_lines bigint, words bigint"
    return spark.createDataFrame(
        [(row["lines"], row["blank_lines"], row["tokens"], row["long_lines"], row["words"])],
        schema)


HOUR_MS = 3_600_000

TRENDING_WORDS_SQL = """
WITH t AS (SELECT time_bucket(INTERVAL 1 HOUR, log_ts) AS h, unnest(string_split(lower(payload), ' ')) AS word
           FROM msg_log WHERE topic = 'lines.raw'),
c AS (SELECT h, word, count(*) AS n FROM t WHERE word <> '' GROUP BY ALL),
e AS (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, log_ts) + INTERVAL 1 HOUR AS report_ts FROM msg_log WHERE topic = 'lines.raw'),
g AS (SELECT report_ts, word, coalesce(sum(n) FILTER (h >= report_ts - INTERVAL 24 HOUR), 0)::BIGINT AS recent,
             coalesce(sum(n) FILTER (h < report_ts - INTERVAL 24 HOUR), 0)::BIGINT AS before
      FROM e JOIN c ON h < report_ts AND h >= report_ts - INTERVAL 48 HOUR GROUP BY ALL)
SELECT report_ts, row_number() OVER (PARTITION BY report_ts ORDER BY recent - before DESC, word)::INT AS rank, word, recent, before,
       recent - before AS gain
FROM g WHERE recent > before QUALIFY rank <= 10
"""


def trending_words(spark: SparkSession, base_dir: str, k: int = 10, hours: int = 24) -> DataFrame:
    """At the end of every hour that holds a message, the ``k`` words that occurred most often
    above their count in the ``hours`` before the last ``hours``."""
    session.configure(spark)
    log = read_table(spark, base_dir, "msg_log").where("topic = 'lines.raw'").select("payload", F.unix_millis("log_ts").alias("ms"))
    said = log.select("ms", F.explode(F.split(F.lower("payload"), " ", -1)).alias("word")).where("word <> ''")
    span = hours * HOUR_MS
    counts = sliding_counts(said, ["word"], "ms", HOUR_MS, {"recent": (span, 0), "before": (2 * span, span)})
    ends = log.select(((F.floor(F.col("ms") / HOUR_MS) + 1) * HOUR_MS).alias("end_ms")).distinct()
    gained = counts.where("recent > before").withColumn("gain", F.col("recent") - F.col("before")).join(ends, "end_ms", "left_semi")
    order = Window.partitionBy("end_ms").orderBy(F.desc("gain"), "word")
    ranked = gained.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(ms_to_ts(F.col("end_ms")).alias("report_ts"), "rank", "word", "recent", "before", "gain")
