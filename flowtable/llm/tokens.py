"""Token ids of whole texts, their decoding, and token counts without ids."""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.llm.byte_pairs import BytePairs, Remembered, load, send_file
from flowtable.llm.scratch import small_batches, with_columns


class Encoder:
    """Token ids of texts under a vocabulary that drops white space between pieces.

    No piece spans a blank, so each blank-free stretch of text has ids of its own; those of
    frequent stretches are remembered.
    """

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.by_piece = Remembered(self._piece)
        self.by_stretch = Remembered(self._stretch)

    def _piece(self, piece: str) -> bytes:
        return array("I", [i for i in self.pairs.merge(piece)[0] if i >= 0]).tobytes()

    def _stretch(self, text: str) -> bytes:
        return b"".join([self.by_piece[p] if isinstance(p, str) else array("I", [p]).tobytes()
                         for p in self.pairs.split(text)])

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers in machine order (little-endian)."""
        return b"".join(map(self.by_stretch.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, put together with blanks: the file names no
        decoder that would turn them back into plain text."""
        return " ".join(map(self.pairs.strings.__getitem__, memoryview(ids).cast("I").tolist()))


class Counter:
    """Token counts of texts under a byte-level vocabulary whose pieces take a leading blank.

    A blank begins a new piece unless it has white space on both sides, so texts are counted
    stretch by stretch; the few with such blanks are cut by the full pattern instead.
    """

    inner_blank = regex.compile(r"\s (?!\S)").search

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.by_piece = Remembered(self._piece)
        self.after_blank = Remembered(lambda stretch: self._whole(" " + stretch))

    def _piece(self, piece: str) -> int:
        return len(piece.encode()) - self.pairs.merge(piece)[1]

    def _whole(self, text: str) -> int:
        return sum([self.by_piece[p] if isinstance(p, str) else 1 for p in self.pairs.split(text)])

    def count(self, text: str) -> int:
        if self.inner_blank(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + sum(map(self.after_blank.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def encoder(name: str) -> Encoder:
    """This worker's encoder; what it remembers serves all its tasks."""
    return Encoder(load(name))


@functools.lru_cache(maxsize=2)
def counter(name: str) -> Counter:
    return Counter(load(name))


def encode_texts(docs: DataFrame, vocabulary: str, text_column: str = "text", ids: bool = False) -> DataFrame:
    """Encode and decode every whole text with the ``tokenizer.json`` file ``vocabulary``.

    The text column gives way to ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text in UTF-8), both in
    lower-case hex, and with ``ids=True`` to ``token_ids`` as well; all other columns stay.
    A column that has one of these names is replaced.  A null text counts as empty.
    """
    small_batches(docs.sparkSession)
    name = send_file(docs.sparkSession, vocabulary)
    types = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    if ids:
        types["token_ids"] = pa.list_(pa.int32())
    docs = docs.drop(*(set(types) - {text_column}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(name)
        for batch in batches:
            out, encoded = {k: [] for k in types}, []
            for text in batch.column(batch.schema.names.index(text_column)):
                found = tool.encode(text.as_py() or "")
                out["n_tokens"].append(len(found) // 4)
                out["ids_sha256"].append(sha256(found).hexdigest())
                out["decoded_sha256"].append(sha256(tool.decode(found).encode()).hexdigest())
                if ids:
                    encoded.append(found)
            if ids:
                ends = np.cumsum([0, *out["n_tokens"]], dtype=np.int32)
                out["token_ids"] = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), np.int32))
            yield with_columns(batch, text_column, out, types, keep_text=False)

    schema = docs.drop(text_column)
    for column, kind in (("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string"),
                         *([("token_ids", "array<int>")] if ids else [])):
        schema = schema.withColumn(column, F.lit(None).cast(kind))
    return docs.mapInArrow(run, schema.schema)


def count_tokens(docs: DataFrame, vocabulary: str, text_column: str = "text", limit: int = 1024) -> DataFrame:
    """Count the tokens of every whole text under the ``tokenizer.json`` file ``vocabulary``.

    A text has as many tokens as bytes, less the merges that apply to them; a special string
    in it is one token.  The text column gives way to ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens); all other columns stay, but for those of
    these names.  A null text counts as empty.
    """
    small_batches(docs.sparkSession)
    name = send_file(docs.sparkSession, vocabulary)
    types = {"n_bytes": pa.int64(), "n_tokens": pa.int64(), "over_limit": pa.bool_()}
    docs = docs.drop(*(set(types) - {text_column}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = counter(name)
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.schema.names.index(text_column)).to_pylist()]
            counts = list(map(tool.count, texts))
            yield with_columns(batch, text_column, {
                "n_bytes": [len(t.encode()) for t in texts], "n_tokens": counts,
                "over_limit": [n > limit for n in counts]}, types, keep_text=False)

    schema = docs.drop(text_column)
    for column, kind in (("n_bytes", "long"), ("n_tokens", "long"), ("over_limit", "boolean")):
        schema = schema.withColumn(column, F.lit(None).cast(kind))
    return docs.mapInArrow(run, schema.schema)
