"""Loading named tables and the clean-up views most jobs start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: str, files_at_once: int = 200) -> DataFrame:
    """``<base_dir>/<name>.parquet``, one file or a folder that still grows, as a stream whose
    micro-batches take at most ``files_at_once`` files."""
    # A file stream takes a folder or a pattern; the pattern matches the table in both forms.
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_at_once).parquet(
        f"{base_dir.rstrip('/')}/{name}.parque[t]")


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` struct is greatest (nulls lowest).

    Planned as a partial + final aggregate of ``max_by``, so a hot key is reduced on the
    map side before the shuffle and never gathered into one task.
    """
    value_cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in value_cols])
    best = (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.struct(*order)).alias("_best"))
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols])
    )
    return best.select(*df.columns)


def current_accounts(accounts: DataFrame) -> DataFrame:
    """Current account per user: greatest ``updated_at``, ties by greatest ``username``."""
    return latest_per_key(accounts, ["user_id"], [F.col("updated_at"), F.col("username")])


def distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop copies of rows that are equal in ``keys`` (the copies are identical rows)."""
    return df.dropDuplicates(keys)
