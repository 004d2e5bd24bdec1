"""Web archives (WARC): writing captures, reading them back and merging their indexes.

Payloads that occur several times are stored once; other captures of them are revisits.
Each archive's index is a run sorted by URL key and time.  Spark deals the runs out by key
range, and a loser tree merges the runs of each range, so the captures of every page come
out as one history, in global order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable import session
from flowtable.llm.scratch import saved, small_batches

END_OF_HEADER = b"\r\n\r\n"
INDEX_SCHEMA = """url_key string, captured_at string, page_id long, url string, payload_bytes long,
    payload_digest string, record_type string, refers_to long, archive string, offset long"""
INDEX_TYPES = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                         ("refers_to", pa.int64()), ("archive", pa.string()), ("offset", pa.int64())])


def write_archives(pages: DataFrame, path: str, captured_at: Column, least_bytes: int = 1000,
                   records_per_file: int = 2000) -> None:
    """Write one WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the HTML in UTF-8 (null: empty).  Of captures with equal payloads of at
    least ``least_bytes`` bytes, those with the largest page id are responses and the others
    revisits, which name that page instead of repeating the payload.  Line breaks in a URL
    are written as ``%0D`` and ``%0A``.  Each archive is packed with gzip as a whole.
    """
    payload = F.coalesce("html", F.lit(""))
    captures = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                            F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
                            F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    # Written first, so that Spark knows its size and shuffles no payloads for a small one.
    repeated = saved(captures.where(F.col("size") >= least_bytes).groupBy("digest")
                     .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    revisit = F.coalesce(F.col("first") != F.coalesce("page_id", F.col("first") - 1), F.lit(False))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), page("page_id"), F.lit("WARC-Date: "), "date",
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest", F.lit("\r\nX-Payload-Length: "), F.col("size").cast("string"),
        F.lit("\r\n"), F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), page("first"))).otherwise(""),
        F.lit("Content-Length: "), F.when(revisit, "0").otherwise(F.col("size").cast("string")),
        F.lit(END_OF_HEADER.decode()), F.when(revisit, "").otherwise(F.col("payload")))
    # A record ends with two line breaks, which the text writer adds after every row.
    (captures.join(repeated, "digest", "left").select(record.alias("value")).write
     .option("lineSep", END_OF_HEADER.decode()).option("maxRecordsPerFile", records_per_file).text(path, compression="gzip"))


def url_key(url: str | None) -> str:
    """Host labels from the top domain down, then the path: captures of a site sort together."""
    rest = (url or "").partition("://")[2] or url or ""
    host = rest.split("/")[0].split("?")[0].split("#")[0]
    return ",".join(reversed(host.lower().split(":")[0].split("."))) + ")" + rest[len(host):].split("#")[0]


def _page(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, dict[str, str], memoryview]]:
    """``(archive, offset, header fields, block)`` of each record of the archives that come in.

    ``line`` holds the archives' lines, one archive after the other, and ``archive`` the name of
    the archive on lines that may begin a record.  No more than one record and one batch are
    held at a time, however large an archive is.
    """
    waiting, size, wanted, at = [], 0, 0, 0
    starts, archive, begin = deque(), None, 0
    for batch in batches:
        lines, names = batch.column("line"), batch.column("archive")
        places = at + size + np.cumsum(np.concatenate(([0], pc.binary_length(lines).to_numpy().astype(np.int64) + 1)))
        named = np.flatnonzero(names.is_valid().to_numpy(zero_copy_only=False))
        starts.extend(zip(places[named].tolist(), names.take(pa.array(named)).to_pylist()))
        waiting.append("\n".join([*lines.to_pylist(), ""]).encode())
        size += len(waiting[-1])
        if size < wanted:
            continue
        data, place, wanted = b"".join(waiting), 0, 0
        while (body := data.find(END_OF_HEADER, place) + len(END_OF_HEADER)) >= len(END_OF_HEADER):
            fields = dict(line.split(": ", 1) for line in data[place:body - len(END_OF_HEADER)].decode().split("\r\n")[1:])
            end = body + int(fields["Content-Length"])
            if end + len(END_OF_HEADER) > len(data):
                wanted = end + len(END_OF_HEADER) - place
                break
            while starts[0][0] < at + place:  # a payload's line that looks like a record's first
                starts.popleft()
            if starts[0][1] != archive:
                begin, archive = starts[0]
            yield archive, at + place - begin, fields, memoryview(data)[body:end]
            place = end + len(END_OF_HEADER)
        waiting, size, at = [data[place:]], len(data) - place, at + place


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of index entries for each archive."""
    for _, records in groupby(read_records(batches), key=itemgetter(0)):
        run = []
        for archive, offset, fields, block in records:
            kind, url = fields["WARC-Type"], fields.get("WARC-Target-URI")
            digest = sha1(block).hexdigest() if kind == "response" else fields["WARC-Payload-Digest"].removeprefix("sha1:")
            size = len(block) if kind == "response" else int(fields["X-Payload-Length"])
            run.append((url_key(url), fields["WARC-Date"], _page(fields["WARC-Record-ID"]), url, size, digest, kind,
                        _page(fields.get("WARC-Refers-To")), archive, offset))
        run.sort(key=_order)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*run), INDEX_TYPES)], schema=INDEX_TYPES)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[8], entry[9]


def merge_runs(runs: list[list], order) -> Iterator:
    """Merge sorted lists with a tournament of losers.

    Each inner node keeps the run that lost there, so the next entry costs one comparison a
    level on the winner's way up.
    """
    runs = [r for r in runs if r]
    k = len(runs)
    places = [0] * k
    heads = [(0, order(r[0])) for r in runs]  # (1,) once a run is used up
    losers = [-1] * max(k, 1)
    winner = -1
    for i in range(k):
        winner, node = i, (i + k) // 2
        while node:
            if losers[node] < 0:
                losers[node], winner = winner, -1
                break
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
    while k and heads[winner] != (1,):
        yield runs[winner][places[winner]]
        places[winner] += 1
        heads[winner] = (0, order(runs[winner][places[winner]])) if places[winner] < len(runs[winner]) else (1,)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list] = {}
    for batch in batches:
        for entry in zip(*(c.to_pylist() for c in batch.columns)):
            runs.setdefault(entry[8], []).append(entry)
    for run in runs.values():
        run.sort(key=_order)  # sorted already, unless blocks of a run arrived out of turn
    merged, size = merge_runs(list(runs.values()), _order), 10000
    while rows := [e for _, e in zip(range(size), merged)]:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), INDEX_TYPES)], schema=INDEX_TYPES)


def capture_histories(spark, path: str) -> DataFrame:
    """Index all archives under ``path``: one row for each capture, in the order of URL key,
    time and page id across partitions as well as within them.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in lower-case hex) describe the full
    payload, for revisits too; ``refers_to`` is the page whose response holds a revisit's
    payload; ``archive`` and ``offset`` say where the record is in the unpacked archive.
    """
    small_batches(spark)
    # Packed files are never split, so each one's lines come to one task in order.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.when(F.col("value").startswith("WARC/1.1"), F.col("_metadata.file_name")).alias("archive"))
    runs = saved(lines.mapInArrow(_index, INDEX_SCHEMA), "archive-indexes")
    return runs.repartitionByRange("url_key", "captured_at", "page_id", "archive", "offset").mapInArrow(_merged, INDEX_SCHEMA)


def archive_pages(pages: DataFrame, captured_at: datetime, **options) -> DataFrame:
    """Write ``pages`` into new archives in the shared checkpoint folder and return their
    capture histories (see :func:`write_archives` and :func:`capture_histories`)."""
    path = session.work_dir(pages.sparkSession, "archives")
    write_archives(pages, path, F.lit(captured_at), **options)
    return capture_histories(pages.sparkSession, path)
