"""Byte-level token ids by longest matches, for vocabularies given as ranked byte strings.

An automaton finds all vocabulary entries in a piece of text in one scan.  From left to
right, the longest entry is taken that goes with its left neighbour; where none does, the
neighbour gives way to its next shorter entry.  Two entries go together when merging their
joined bytes pair by pair would give just these two, and a sequence in which all neighbours
go together is the one that merging the whole piece gives.
"""

from __future__ import annotations

import functools
from base64 import b64decode
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.llm.byte_pairs import BYTE_LEVEL_PATTERN, Remembered, send_file
from flowtable.llm.scratch import small_batches, with_columns


class ByteVocabulary:
    """Ranked byte strings: one line ``<base64> <rank>`` for each, the rank being its id."""

    pieces = regex.compile(BYTE_LEVEL_PATTERN).findall
    inner_blank = regex.compile(r"\s (?!\S)").search

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, f))}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.sizes = {rank: len(token) for token, rank in self.ranks.items()}
        # Entries are matched from the end of a piece to its start, so that all that begin at
        # one place come together, the longest first.  Those that no merges lead to stay out.
        self.matcher = ahocorasick.Automaton()
        self.shorter: dict[int, int | None] = {}
        for token, rank in sorted(self.ranks.items(), key=lambda entry: len(entry[0])):
            if self.merge(token) == [token]:
                self.matcher.add_word(token[::-1].decode("latin-1"), rank)
                starts = (self.ranks.get(token[:n]) for n in range(len(token) - 1, 0, -1))
                self.shorter[rank] = next((r for r in starts if r in self.shorter), None)
        self.matcher.make_automaton()
        self.together: dict[int, bool] = {}
        self.by_piece = Remembered(self.encode_piece)
        self.after_blank = Remembered(lambda stretch: self._whole(" " + stretch))

    def merge(self, data: bytes) -> list[bytes]:
        """Merge the neighbours whose joined bytes rank lowest, the first of equals, until none do."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens can be neighbours; remembered for up to two million pairs."""
        key = left << 32 | right
        known = self.together.get(key)
        if known is None:
            if len(self.together) >= 2_000_000:
                self.together.clear()
            a, b = self.tokens[left], self.tokens[right]
            known = self.together[key] = self.merge(a + b) == [a, b]
        return known

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if data in self.ranks:
            return (self.ranks[data],)
        n, size, ids, at = len(data), self.sizes, [], 0
        # The longest entry at each place, by the place's distance from the end.
        longest = dict(reversed([*self.matcher.iter(data[::-1].decode("latin-1"))]))
        token, dead = longest[n - 1], set()
        while at < n:
            while token is not None and (at + size[token] in dead or ids and not self.compatible(ids[-1], token)):
                token = self.shorter[token]
            if token is None:
                # Only one sequence fits the text before a place, so no other leads on from here.
                dead.add(at)
                token = ids.pop()
                at -= size[token]
                token = self.shorter[token]
            else:
                ids.append(token)
                at += size[token]
                token = longest.get(n - 1 - at)
        return tuple(ids)

    def _whole(self, text: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.by_piece.__getitem__, self.pieces(text))))

    def encode(self, text: str) -> list[int]:
        """The ids of a text.  A blank begins a new piece, unless it has white space on both
        sides, so texts without such blanks are looked up stretch by stretch."""
        if self.inner_blank(text):
            return list(self._whole(text))
        first, *rest = text.split(" ")
        return list(chain(self._whole(first), chain.from_iterable(map(self.after_blank.__getitem__, rest))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def vocabulary(name: str) -> ByteVocabulary:
    """This worker's copy of the file sent under ``name``; what it remembers serves all its tasks."""
    return ByteVocabulary(SparkFiles.get(name))


def encode_bytes(docs: DataFrame, ranks: str, text_column: str = "text", ids: bool = False) -> DataFrame:
    """Encode every whole text with the ``.tiktoken`` file ``ranks``, and decode it again.

    Each piece of a text (a word with its leading blank, a number, white space, ...) is encoded
    by itself; special strings count as ordinary text.  The text column gives way to
    ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by commas) and ``decoded_sha256``
    (of the decoded bytes), both in lower-case hex, and with ``ids=True`` to ``token_ids`` as
    well; all other columns stay, but for those of these names.  A null text counts as empty.
    """
    small_batches(docs.sparkSession)
    name = send_file(docs.sparkSession, ranks)
    types = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    if ids:
        types["token_ids"] = pa.list_(pa.int32())
    docs = docs.drop(*(set(types) - {text_column}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = vocabulary(name)
        decimals = {i: str(i) for i in tool.tokens}
        for batch in batches:
            out = {k: [] for k in types}
            for text in batch.column(batch.schema.names.index(text_column)):
                found = tool.encode(text.as_py() or "")
                out["n_tokens"].append(len(found))
                out["ids_sha256"].append(sha256(",".join(map(decimals.__getitem__, found)).encode()).hexdigest())
                out["decoded_sha256"].append(sha256(tool.decode(found)).hexdigest())
                if ids:
                    out["token_ids"].append(found)
            yield with_columns(batch, text_column, out, types, keep_text=False)

    schema = docs.drop(text_column)
    for column, kind in (("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string"),
                         *([("token_ids", "array<int>")] if ids else [])):
        schema = schema.withColumn(column, F.lit(None).cast(kind))
    return docs.mapInArrow(run, schema.schema)
