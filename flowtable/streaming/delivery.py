"""Delivery guarantees for message-log streams.

* ``start_log_ingest`` -- subscribe to topics under an isolation level and append each
  visible record with its metadata to a table; consumed offsets live in the checkpoint.
* ``relay_sink`` -- a ``foreachBatch`` function that republishes records (key kept) through
  the epoch sink: output and consumed offsets commit together, because an epoch replayed
  after a failure finds its output complete and is not written again.
* ``start_atomic_publish`` -- publish batches through Spark's file sink: a batch becomes
  visible to readers only when its commit-log entry is written, so a failed batch is never
  seen partly, and a restart retries it in full.

``log_stream`` serves a log table through the table-slice source, ``rows_per_batch`` rows
per micro-batch, as a stand-in for a broker subscription.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.sinks import epochs
from flowtable.sources import msglog
from flowtable.streaming.extensions import register_source

LOG_SCHEMA = ("topic string, part_no int, offset bigint, log_ts timestamp, msg_key string, payload string, "
              "msg_id string, txn_outcome string")
RELAY_SCHEMA = "src_part_no int, src_offset bigint, key string, value string"


def log_stream(spark: SparkSession, log_path: str, rows_per_batch: int, partitions: int = 4) -> DataFrame:
    """The rows of a log table as a stream, in file order."""
    register_source(spark)
    return (spark.readStream.format("table_slices").schema(LOG_SCHEMA).option("path", log_path)
            .option("partitions", str(partitions)).option("rowsPerBatch", str(max(1, rows_per_batch))).load())


def _trigger(writer, once: bool):
    return writer.trigger(once=True) if once else writer.trigger(processingTime="0 seconds")


def drain(query) -> None:
    """Process everything the source offers, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def start_log_ingest(stream: DataFrame, topics: list[str], isolation: str, table_dir: str, checkpoint: str,
                     once: bool = False):
    """Append visible records of ``topics`` in the consumer's record shape to a table."""
    records = msglog.as_records(msglog.visible(stream, topics, isolation))
    writer = (records.writeStream.format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start()


def relay_records(batch: DataFrame, source_topic: str, isolation: str) -> DataFrame:
    """The records a relay republishes: key and value unchanged, with source position."""
    recs = msglog.visible(batch, [source_topic], isolation)
    return recs.select(F.col("part_no").alias("src_part_no"), F.col("offset").alias("src_offset"),
                       F.col("msg_key").alias("key"), F.col("payload").alias("value"))


def relay_sink(out_root: str, source_topic: str, isolation: str = msglog.READ_COMMITTED):
    """``foreachBatch`` function republishing each batch exactly once into ``out_root``."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        epochs.write_epoch(relay_records(batch, source_topic, isolation), out_root, epoch_id)

    return sink


def start_relay(stream: DataFrame, sink, checkpoint: str, once: bool = False):
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, once).start()


def read_relayed(spark: SparkSession, out_root: str) -> DataFrame:
    return epochs.read_epochs(spark, out_root, RELAY_SCHEMA)


def start_atomic_publish(records: DataFrame, table_dir: str, checkpoint: str, once: bool = False):
    """Publish ``records`` batch by batch through the file sink (all of a batch or none)."""
    writer = (records.writeStream.format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, once).start()
