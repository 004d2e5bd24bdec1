"""Stream extension points: a stateful step function per key, a caller-written source and a
caller-written writer.

* ``start_step_stream`` runs a user ``step(key, rows, state) -> (output, state)`` with
  ``applyInPandasWithState``; the state (any picklable value) lives in Spark's state store
  and therefore in the query checkpoint.  Rows of a key inside one micro-batch are sorted by
  the order column before the step sees them.
* ``TableSliceSource`` is a Python data source that serves the rows of a Parquet table as a
  stream, a fixed number of rows per micro-batch, each micro-batch split into parallel
  row-range partitions (one partition gives a serial source).
* ``RowFileWriter`` is a writer with the open / process / close life cycle of
  ``writeStream.foreach``; each (epoch, partition) is written at most once.
"""

from __future__ import annotations

import json
import pickle
import sys
from datetime import date, datetime
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import BinaryType, StructField, StructType


def start_step_stream(stream: DataFrame, keys: list[str], order_col: str,
                      step: Callable[[tuple, pd.DataFrame, Any], tuple[pd.DataFrame, Any]],
                      output_schema: str, sink: Callable, checkpoint: str, available_now: bool = True):
    """Run ``step`` per key over a stream; ``sink(batch_df, epoch_id)`` receives the output."""
    state_schema = StructType([StructField("blob", BinaryType())])
    out_schema = StructType.fromDDL(output_schema)

    def run(key, frames, state):
        rows = pd.concat(list(frames), ignore_index=True).sort_values(order_col, kind="stable")
        current = pickle.loads(state.get[0]) if state.exists else None
        out, current = step(tuple(key), rows, current)
        state.update((pickle.dumps(current),))
        if out is not None and len(out):
            yield out

    result = stream.groupBy(*keys).applyInPandasWithState(
        run, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
    writer = result.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


#: A partition of the table source has at most so many rows.
ROWS_PER_PARTITION = 250_000


class RowRange(InputPartition):
    """Rows ``start`` to ``end - 1`` of one file."""

    def __init__(self, file: str, start: int, end: int):
        self.file = file
        self.start = start
        self.end = end


def _file_system(options: dict) -> tuple:
    """The file system that holds the table, and the table's path in it."""
    import pyarrow.fs as pafs

    path = options["path"].replace("file://", "", 1)
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


class _Table:
    """The Parquet files of a table, a single file or a folder, as one run of rows.

    Making one reads the footer of every file, so only the planning process does.
    """

    def __init__(self, options: dict):
        import pyarrow.dataset as ds

        fs, base = _file_system(options)
        self.parts = int(options.get("partitions", "1"))
        self.files = [(f.path, f.metadata.num_rows)
                      for f in sorted(ds.dataset(base, filesystem=fs, format="parquet").get_fragments(), key=lambda f: f.path)]
        self.rows = sum(n for _, n in self.files)

    def ranges(self, start: int, end: int) -> list[RowRange]:
        """Rows ``start`` to ``end - 1`` of the table, in pieces that never span two files."""
        step = max(1, min(ROWS_PER_PARTITION, -(-(end - start) // max(1, self.parts))))
        out, first = [], 0
        for file, n in self.files:
            low, high = max(start, first), min(end, first + n)
            out += [RowRange(file, s - first, min(high, s + step) - first) for s in range(low, high, step)]
            first += n
        return out


def _read(options: dict, part: RowRange) -> Iterator:
    """The rows of one partition, from its own file alone."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    with _file_system(options)[0].open_input_file(part.file) as source:
        pf = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
        # Some writers leave out that instants are UTC; the stream needs it.
        schema = pa.schema([pa.field(f.name, pa.timestamp("us", "UTC")) if pa.types.is_timestamp(f.type) else f
                            for f in pf.schema_arrow])
        offset = 0
        for group in range(pf.metadata.num_row_groups):
            n = pf.metadata.row_group(group).num_rows
            low, high = max(part.start, offset), min(part.end, offset + n)
            if low < high:
                yield from pf.read_row_group(group).slice(low - offset, high - low).cast(schema).to_batches()
            offset += n


class _SliceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        table = _Table(self.options)
        return table.ranges(0, table.rows)

    def read(self, partition: RowRange):
        yield from _read(self.options, partition)


class _SliceStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.rows_per_batch = int(options.get("rowsPerBatch", "100000"))
        self.table = _Table(self.options)
        self.current = 0

    def __getstate__(self) -> dict:
        return {**self.__dict__, "table": None}  # tasks get their own partition only

    def initialOffset(self) -> dict:
        return {"row": 0}

    def latestOffset(self) -> dict:
        self.current = min(self.table.rows, self.current + self.rows_per_batch)
        return {"row": self.current}

    def partitions(self, start: dict, end: dict):
        self.current = max(self.current, end["row"])
        return self.table.ranges(start["row"], end["row"])

    def read(self, partition: RowRange):
        yield from _read(self.options, partition)

    def commit(self, end: dict) -> None:
        return None


def register_source(spark) -> None:
    """Register ``TableSliceSource`` with the session.

    The source's code is pickled by value, so the Python process that plans the source
    does not need this package on its path.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TableSliceSource)


class TableSliceSource(DataSource):
    """Rows of a Parquet table, one file or a folder of them, in order of file name and place.

    Options: ``path``, ``partitions`` (at least so many for each batch) and ``rowsPerBatch``.

    The caller declares the schema with ``.schema(...)`` on the reader.
    """

    @classmethod
    def name(cls) -> str:
        return "table_slices"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _SliceReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _SliceStreamReader(self.options)


def _encode(value):
    """JSON form of values json cannot write: instants with their offset, dates as text."""
    if isinstance(value, datetime):
        return value.astimezone().isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).hex()
    return str(value)


def read_row_files(spark, folder: str, schema: str) -> DataFrame:
    """Rows delivered by ``RowFileWriter``: per (epoch, partition) exactly one attempt that
    closed without error (the first by name), so a retried or speculative task that also
    finished does not deliver its rows twice."""
    from pyspark.sql import functions as F

    part_of = F.regexp_extract("path", "(epoch=[0-9]+/part=[0-9]+)/[^/]+[.]done$", 1)
    done = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.done").load(folder)
            .select(part_of.alias("_part"), F.regexp_extract("path", "([^/]+)[.]done$", 1).alias("_attempt"))
            .groupBy("_part").agg(F.min("_attempt").alias("_attempt")))
    rows = (spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl")
            .json(folder).withColumn("_attempt", F.regexp_extract(F.col("_metadata.file_path"), "([^/]+)[.]jsonl$", 1)))
    return rows.join(done.select("_attempt"), "_attempt", "left_semi").drop("_attempt")


class RowFileWriter:
    """``writeStream.foreach`` writer: each partition of each epoch becomes one JSON-lines
    file under ``folder``; an (epoch, partition) already written is skipped on replay."""

    def __init__(self, folder: str):
        self.folder = folder

    def _fs(self):
        import pyarrow.fs as pafs

        uri = self.folder if "://" in self.folder else f"file://{self.folder}"
        return pafs.FileSystem.from_uri(uri)

    def open(self, partition_id: int, epoch_id: int) -> bool:
        import pyarrow.fs as pafs

        self.fs, base = self._fs()
        self.dir = f"{base}/epoch={epoch_id:010d}/part={partition_id:05d}"
        done = [i for i in self.fs.get_file_info(pafs.FileSelector(self.dir, allow_not_found=True))
                if i.base_name.endswith(".done")]
        if done:
            return False
        self.attempt = uuid.uuid4().hex
        self.fs.create_dir(self.dir, recursive=True)
        self.out = self.fs.open_output_stream(f"{self.dir}/{self.attempt}.jsonl")
        return True

    def process(self, row) -> None:
        self.out.write((json.dumps(row.asDict(), default=_encode) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        out = getattr(self, "out", None)
        if out is None:
            return
        out.close()
        if error is None:
            with self.fs.open_output_stream(f"{self.dir}/{self.attempt}.done") as marker:
                marker.write(b"done\n")
