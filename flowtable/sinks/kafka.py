"""Publishing keyed records to a message log through Spark's Kafka sink.

``kafka_records`` shapes rows as producer records (``key``, ``value``, ``topic`` and a
``msg_id`` header).  The message id is a hash of chosen columns, so every retry of the same
record carries the same id and readers can drop copies by id.  Spark's Kafka sink delivers
at least once; the stable id is what makes the end result exactly once.  Connection
settings are the caller's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def message_id(cols: list[str]) -> Column:
    """Stable id of a record: SHA-256 of the chosen columns (nulls kept distinct)."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def kafka_records(df: DataFrame, key_col: str, value_col: str, topic: str | None = None,
                  topic_col: str | None = None, id_cols: list[str] | None = None) -> DataFrame:
    """Rows as producer records for a fixed ``topic`` or a per-row ``topic_col``."""
    if (topic is None) == (topic_col is None):
        raise ValueError("give exactly one of topic or topic_col")
    cols = [F.col(key_col).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"),
            (F.lit(topic) if topic is not None else F.col(topic_col)).alias("topic")]
    if id_cols:
        header = F.struct(F.lit("msg_id").alias("key"), message_id(id_cols).cast("binary").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return df.select(*cols)


def write_kafka(records: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Publish a batch of producer records."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def start_kafka_stream(records: DataFrame, bootstrap_servers: str, checkpoint: str,
                       options: dict[str, str] | None = None):
    """Publish a stream of producer records; offsets and progress live in ``checkpoint``."""
    writer = (records.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start()
