"""File round trips: JSON lines with an inferred schema, whole-file reads, and merging
account changes into a written current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable import session
from flowtable.sinks import tables
from flowtable.sinks.files import write_json_lines
from flowtable.sources.files import read_json_lines, read_whole_files
from flowtable.tables import read_table

ACCOUNT_COLUMNS = ["user_id", "username", "sex", "age", "dept", "salary", "birthday", "city", "updated_at"]
# What schema inference gives the columns that aren't text, for files where one is null throughout.
JSON_TYPES = {"sex": "boolean", "age": "bigint", "salary": "double"}


def json_users_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every account row as JSON lines and read the files back with an inferred
    schema (numbers as bigint/double, dates and instants as text)."""
    session.configure(spark)
    accounts = read_table(spark, base_dir, "accounts")
    out = write_json_lines(accounts, session.work_dir(spark, "accounts_json"))
    back = read_json_lines(spark, out)
    missing = [c for c in ACCOUNT_COLUMNS if c not in back.columns]
    for c in missing:
        back = back.withColumn(c, F.lit(None).cast(JSON_TYPES.get(c, "string")))
    return back.select(*ACCOUNT_COLUMNS)


def file_line_counts(spark: SparkSession, paths: str | list[str], path_glob: str | None = None) -> DataFrame:
    """One row per file: ``file_path, content, line_count, char_count``.

    Each file is read whole; its lines are the LF-terminated pieces of the content.
    """
    files = read_whole_files(spark, paths, path_glob)
    return files.select(
        "file_path", "content",
        (F.size(F.split("content", "\n", -1)) - 1).cast("long").alias("line_count"),
        F.length("content").cast("long").alias("char_count"))


def merge_account_changes(spark: SparkSession, table_root: str, changes: DataFrame) -> int:
    """Merge one batch of account changes into the current table at ``table_root``."""
    return tables.merge_latest(spark, table_root, changes.select(*ACCOUNT_COLUMNS), ["user_id"],
                               [F.col("updated_at"), F.col("username")])


def current_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The current account table as last written."""
    return tables.read_current(spark, table_root)
