"""Daily loads taken in while a stream runs, with two sources matched within each load.

A load may consist of any number of Parquet files.  It counts as in once a file that names its
folder appears among the announcements, so half-written loads are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.sinks import epochs

LOAD_SCHEMA = "load_date date, source string, id bigint, user_id string, url string"
FIGURES_SCHEMA = "load_date date, logins bigint, requests bigint, copies bigint, matched_users bigint, orphan_requests bigint"
ORPHANS_SCHEMA = "load_date date, req_id bigint, user_id string, url string"


def tagged(logins: DataFrame, requests: DataFrame) -> DataFrame:
    """Both sources as rows of one load table."""
    day = lambda ms: F.to_date(F.timestamp_millis(ms)).alias("load_date")
    return logins.select(day("login_ms"), F.lit("login").alias("source"), F.col("login_id").alias("id"), "user_id",
                         F.lit(None).cast("string").alias("url")).unionAll(
        requests.select(day("req_ms"), F.lit("request").alias("source"), F.col("req_id").alias("id"), "user_id", "url"))


def reconcile(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The figures of every load in ``rows``, and its requests without a login of their user.

    Copies (equal source and id) count once.  Each user's rows are added up before loads are,
    so neither a busy user nor a large load meets in one task.
    """
    is_login = F.col("source") == "login"
    rows_once = rows.groupBy("load_date", "source", "id").agg(
        F.first("user_id").alias("user_id"), F.first("url").alias("url"), F.count(F.lit(1)).alias("rows"))
    users = rows_once.groupBy("load_date", "user_id").agg(
        F.count_if(is_login).alias("logins"), F.count_if(~is_login).alias("requests"), F.sum(F.col("rows") - 1).alias("copies"))
    known = F.col("user_id").isNotNull() & (F.col("logins") > 0)
    figures = users.groupBy("load_date").agg(
        F.sum("logins").alias("logins"), F.sum("requests").alias("requests"), F.sum("copies").alias("copies"),
        F.count_if(known & (F.col("requests") > 0)).alias("matched_users"),
        F.sum(F.when(known, 0).otherwise(F.col("requests"))).alias("orphan_requests"))
    requests, logins = rows_once.where(~is_login), rows_once.where(is_login).select("load_date", "user_id").distinct()
    orphans = requests.join(logins, ["load_date", "user_id"], "left_anti")
    return figures, orphans.select("load_date", F.col("id").alias("req_id"), "user_id", "url")


def start_loads(spark: SparkSession, announcements: str, path: str, checkpoint: str, every: str, loads_at_once: int = 10):
    """Poll the folder ``announcements`` and reconcile each load that a new file there names.

    Figures go to ``path``/figures and orphan requests to ``path``/orphans, exactly once for
    each load, however many of them a poll finds.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        folders = [row["value"] for row in batch.collect()]  # at most loads_at_once
        if folders:
            figures, orphans = reconcile(batch.sparkSession.read.schema(LOAD_SCHEMA).parquet(*folders))
            epochs.write_epoch(orphans, f"{path}/orphans", epoch)
            epochs.write_epoch(figures, f"{path}/figures", epoch)

    names = spark.readStream.option("maxFilesPerTrigger", loads_at_once).text(announcements)
    return names.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def figures(spark: SparkSession, path: str) -> DataFrame:
    return epochs.read_epochs(spark, f"{path}/figures", FIGURES_SCHEMA)


def orphan_requests(spark: SparkSession, path: str) -> DataFrame:
    return epochs.read_epochs(spark, f"{path}/orphans", ORPHANS_SCHEMA)
