"""Exactly-once output per stream epoch without overwriting or deleting.

A micro-batch (epoch) writes into ``<root>/epoch=<E>/attempt=<uuid>``; the attempt is
complete once Spark's ``_SUCCESS`` marker exists.  If an epoch is run again after a failure,
an existing complete attempt means the epoch was already delivered and it is skipped;
otherwise a fresh attempt folder is written.  Readers take one complete attempt per epoch.
Because an epoch replays the same input offsets, every complete attempt holds equal rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Epoch -> path of its chosen complete attempt."""
    jvm, fs, path = _fs(spark, root)
    out: dict[int, str] = {}
    if not fs.exists(path):
        return out
    for ep in fs.listStatus(path):
        name = ep.getPath().getName()
        if not name.startswith("epoch="):
            continue
        epoch = int(name[len("epoch="):])
        attempts = sorted(
            a.getPath().toString() for a in fs.listStatus(ep.getPath())
            if a.getPath().getName().startswith("attempt=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if attempts:
            out[epoch] = attempts[0]
    return out


def write_epoch(df: DataFrame, root: str, epoch: int, partition_by: str | None = None) -> bool:
    """Write ``df`` as epoch ``epoch`` unless that epoch is already complete.

    Returns True when written, False when skipped.
    """
    if epoch in committed(df.sparkSession, root):
        return False
    writer = df.write.mode("errorifexists")
    if partition_by:
        # Tasks move their own folders into place, not the driver one after another.  Readers
        # see none of them before the attempt is complete.
        writer = writer.partitionBy(partition_by).option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.parquet(f"{root}/epoch={epoch:010d}/attempt={uuid.uuid4().hex}")
    return True


def read_epochs(spark: SparkSession, root: str, schema: str, below: int | None = None,
                partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """All complete epochs (optionally only those below ``below``) in one read.

    ``partition_cols`` names columns written with ``partitionBy``; their values are parsed
    back from each file's path.
    """
    paths = [p for e, p in sorted(committed(spark, root).items()) if below is None or e < below]
    if not paths:
        return spark.createDataFrame([], schema)
    # One read over all chosen attempt folders; folders written with partitionBy carry
    # their partition value in the path, which is parsed back per file.
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    types = dict(rows.dtypes)
    for name in partition_cols:
        value = F.regexp_extract(F.col("_metadata.file_path"), f"{name}=([^/]+)", 1)
        rows = rows.withColumn(name, value.cast(types[name]))
    return rows


def latest_epoch(spark: SparkSession, root: str, schema: str, below: int) -> DataFrame | None:
    """The newest complete epoch strictly below ``below`` (a state version), if any."""
    eps = [e for e in committed(spark, root) if e < below]
    if not eps:
        return None
    return spark.read.schema(schema).parquet(committed(spark, root)[max(eps)])
