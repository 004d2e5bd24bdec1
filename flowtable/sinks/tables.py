"""Written tables kept as immutable versions under one root folder.

A merge never rewrites the folder it reads: version ``N + 1`` is written next to version
``N``, and readers take the highest complete version (a version is complete once its
``_SUCCESS`` marker exists).  Old versions are left in place for the caller to expire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from flowtable.tables import latest_per_key

VERSION_PREFIX = "version="


def _jvm_fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, path


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, ascending."""
    jvm, fs, path = _jvm_fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The latest complete version of the table, or None when nothing was written yet."""
    vs = versions(spark, root)
    if not vs:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/{VERSION_PREFIX}{vs[-1]:08d}")


def write_version(table: DataFrame, root: str) -> int:
    """Write ``table`` as the next version under ``root``; returns its number."""
    version = max(versions(table.sparkSession, root), default=0) + 1
    table.write.mode("errorifexists").parquet(f"{root}/{VERSION_PREFIX}{version:08d}")
    return version


def merge_latest(spark: SparkSession, root: str, changes: DataFrame, keys: list[str],
                 order: list[Column]) -> int:
    """Merge a change batch into the keyed table at ``root``, keeping per key the row with
    the greatest ``order``.  Returns the new version number.

    The merge is idempotent and order-independent: replaying a batch, or applying batches
    in another order, gives the same table, because "latest per key" is associative,
    commutative and idempotent.
    """
    current = read_current(spark, root)
    merged_input = changes if current is None else current.select(*changes.columns).unionByName(changes)
    return write_version(latest_per_key(merged_input, keys, order), root)
