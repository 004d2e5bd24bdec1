"""Written intermediate tables, and batch sizes that fit a Python worker."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowtable import session


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read from there.

    Later steps then start from files, so a lost executor costs only its own tasks, and a
    table that several steps read is computed once.
    """
    path = session.work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, megabytes: int = 4) -> None:
    """Send rows to Python workers in batches of about ``megabytes`` at most (one row at
    least), so that batches of long texts still fit beside the executor's heap."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))


def with_columns(batch: pa.RecordBatch, text_column: str, columns: dict[str, list],
                 types: dict[str, pa.DataType], keep_text: bool = True) -> pa.RecordBatch:
    """``batch`` with ``columns`` added at its end, and without its text column if so asked."""
    names = [n for n in batch.schema.names if keep_text or n != text_column]
    return pa.RecordBatch.from_arrays([batch.column(batch.schema.names.index(n)) for n in names]
                                      + [pa.array(v, types[k]) for k, v in columns.items()], names + list(columns))
