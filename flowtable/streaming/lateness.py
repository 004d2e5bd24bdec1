"""Late-data classification of a stream with side outputs.

Spark advances its own watermark only between micro-batches and drops rows behind it, so
on-time / late / too-late is decided here, in ``foreachBatch``, against a high-water mark
carried from batch to batch: the largest event time and the number of rows seen so far are
kept as a one-row state table versioned per epoch.  Each epoch writes three outputs through
the epoch sink -- the classification, the counts of accepted (on-time and late) rows per
window, and the too-late rows as a side output -- and then its state version; a replayed
epoch finds its state complete and is skipped.

Within a micro-batch, rows are taken in the order column's order; across micro-batches,
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.functions.time import ms_to_ts
from flowtable.operators.lateness import classify
from flowtable.sinks import epochs

STATE_SCHEMA = "high bigint, seen bigint"
CLASSIFIED_SCHEMA = "seq bigint, window_start timestamp, status string"


class LateClassifier:
    def __init__(self, root: str, order_col: str, time_col: str, size_ms: int, delay_ms: int,
                 lateness_ms: int):
        self.root = root
        self.order_col = order_col
        self.time_col = time_col
        self.size_ms = size_ms
        self.delay_ms = delay_ms
        self.lateness_ms = lateness_ms

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        state_root = f"{self.root}/state"
        if epoch_id in epochs.committed(spark, state_root):
            return
        prior = epochs.latest_epoch(spark, state_root, STATE_SCHEMA, below=epoch_id)
        high, seen = (None, 0)
        if prior is not None:
            row = prior.first()
            high, seen = row["high"], row["seen"]
        rows = batch.where(F.col(self.time_col).isNotNull())
        out = classify(rows, self.order_col, self.time_col, self.size_ms, self.delay_ms, self.lateness_ms,
                       carried_max=high, carried_count=seen).cache()
        try:
            epochs.write_epoch(out.select(F.col(self.order_col).alias("seq"),
                                          ms_to_ts(F.col("_wstart")).alias("window_start"), "status"),
                               f"{self.root}/classified", epoch_id)
            accepted = out.where(F.col("status") != "too_late")
            epochs.write_epoch(accepted.groupBy("_wstart", "status").agg(F.count(F.lit(1)).alias("events"))
                               .select(ms_to_ts(F.col("_wstart")).alias("window_start"), "status", "events"),
                               f"{self.root}/window_counts", epoch_id)
            epochs.write_epoch(out.where(F.col("status") == "too_late").drop("_wstart", "status"),
                               f"{self.root}/too_late", epoch_id)
            stats = rows.agg(F.max(self.time_col).alias("m"), F.count(F.lit(1)).alias("n")).first()
            new_high = high if stats["m"] is None else (stats["m"] if high is None else max(high, stats["m"]))
            state = spark.createDataFrame([(new_high, seen + stats["n"])], STATE_SCHEMA)
            epochs.write_epoch(state, state_root, epoch_id)
        finally:
            out.unpersist()


def start_late_classifier(stream: DataFrame, classifier: LateClassifier, checkpoint: str):
    return (stream.writeStream.foreachBatch(classifier).option("checkpointLocation", checkpoint)
            .trigger(processingTime="0 seconds").start())


def read_classified(spark: SparkSession, root: str) -> DataFrame:
    return epochs.read_epochs(spark, f"{root}/classified", CLASSIFIED_SCHEMA)
