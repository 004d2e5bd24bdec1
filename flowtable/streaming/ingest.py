"""Streaming ingest of files dropped into a folder.

Both jobs append to a Parquet table through Spark's file sink, whose checkpoint records the
files already read and whose commit log makes each micro-batch visible exactly once; a
restarted query resumes from the checkpoint without re-reading finished files.  Input files
must be immutable once they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowtable.functions.text import strip_cr


def text_lines_stream(spark: SparkSession, folder: str, path_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``file_path, line`` for every LF-separated line of new files in ``folder``.

    A line that ended in CR loses that CR; empty lines stay as empty strings.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    return df.select(F.col("_metadata.file_path").alias("file_path"), strip_cr(F.col("value")).alias("line"))


def records_stream(spark: SparkSession, folder: str, schema: StructType | str,
                   timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming typed rows from JSON-lines files, with a declared schema (no inference)."""
    reader = spark.readStream.schema(schema).option("timestampFormat", timestamp_format).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder)


def append_to_table(stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True,
                    poll_interval: str | None = None):
    """Append a stream to a Parquet table; ``poll_interval`` (for example "10 seconds")
    keeps polling, otherwise everything available now is processed and the query stops."""
    writer = (stream.writeStream.format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if poll_interval:
        writer = writer.trigger(processingTime=poll_interval)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
