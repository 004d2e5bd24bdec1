"""A partitioned message log (topics, partitions, offsets) as a DataFrame.

Rows carry ``topic, part_no, offset, log_ts, msg_key, payload, msg_id, txn_outcome``.  The
helpers give the consumer's view of such a log: a set of topics, from the earliest offsets,
under an isolation level, and the record shape of Spark's Kafka source (``key, value,
topic, partition, offset, timestamp``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READ_COMMITTED = "read_committed"
READ_UNCOMMITTED = "read_uncommitted"


def visible(log: DataFrame, topics: list[str] | None = None,
            isolation: str = READ_COMMITTED) -> DataFrame:
    """Records a consumer sees: chosen topics; aborted transactions hidden when reading
    committed data only.

    Records from Kafka carry no transaction outcome; there the source's own isolation level
    (see :func:`kafka_options`) has already hidden what was aborted.
    """
    if isolation not in (READ_COMMITTED, READ_UNCOMMITTED):
        raise ValueError(f"unknown isolation level {isolation!r}")
    out = log
    if topics is not None:
        out = out.where(F.col("topic").isin(list(topics)))
    if isolation == READ_COMMITTED and "txn_outcome" in log.columns:
        out = out.where(F.col("txn_outcome").isNull() | (F.col("txn_outcome") != "abort"))
    return out


def as_records(log: DataFrame) -> DataFrame:
    """The record shape of a log consumer: key, value, topic, partition, offset, timestamp
    (epoch milliseconds, rounded down)."""
    return log.select(
        F.col("msg_key").alias("key"), F.col("payload").alias("value"), "topic",
        F.col("part_no").alias("partition"), "offset",
        F.unix_millis(F.col("log_ts")).alias("timestamp"))


def kafka_options(bootstrap_servers: str, topics: list[str], isolation: str = READ_COMMITTED,
                  starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` subscribing to ``topics``.

    The connection settings are the caller's; consumed offsets live in the query's
    checkpoint, not in the broker.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "kafka.isolation.level": isolation,
    }


def from_kafka(records: DataFrame) -> DataFrame:
    """Project a Kafka source DataFrame onto the log's column names."""
    return records.select(
        "topic", F.col("partition").alias("part_no"), "offset", F.col("timestamp").alias("log_ts"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"))
