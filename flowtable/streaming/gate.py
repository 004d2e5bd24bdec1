"""Web requests let through or refused by a block list that grows while the stream runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.sinks import epochs

DECISIONS_SCHEMA = "req_id bigint, user_id string, url string, req_ms bigint, allowed boolean, blocked_since timestamp"


def decide(requests: DataFrame, blocked: DataFrame) -> DataFrame:
    """``requests`` with ``allowed`` and, where refused, ``blocked_since``.

    A request is refused when ``blocked`` (``user_id``, ``added_at``) names exactly its user at
    or before ``req_ms``.  Requests without a user pass.
    """
    since = blocked.groupBy("user_id").agg(F.min("added_at").alias("blocked_since"))
    told = requests.join(since, "user_id", "left")
    refused = F.coalesce(F.col("blocked_since") <= F.timestamp_millis("req_ms"), F.lit(False))
    return told.select("req_id", "user_id", "url", "req_ms", (~refused).alias("allowed"),
                       F.when(refused, F.col("blocked_since")).alias("blocked_since"))


def start_gate(requests: DataFrame, block_list: Callable[[SparkSession], DataFrame], path: str, checkpoint: str,
               every: str, delay: str = "1 second"):
    """Keep deciding about new ``requests`` (``req_id``, ``user_id``, ``url``, ``req_ms``).

    ``block_list`` is called for every micro-batch, so a user added between two of them is
    refused from the next one on.  Requests come in order within ``delay``; copies with the
    same id and time count once.  Allowed and refused requests go to folders of their own
    under ``path``, each exactly once; :func:`decisions` reads them.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        epochs.write_epoch(decide(batch, block_list(batch.sparkSession)), path, epoch, partition_by="allowed")

    once = requests.withColumn("_at", F.timestamp_millis("req_ms")).withWatermark("_at", delay).dropDuplicates(["req_id", "_at"])
    return (once.drop("_at").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())


def decisions(spark: SparkSession, path: str) -> DataFrame:
    return epochs.read_epochs(spark, path, DECISIONS_SCHEMA, partition_cols=("allowed",))
