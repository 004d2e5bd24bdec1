"""Benchmark passages inside documents, found with suffix arrays of the documents' words.

The documents are cut into shards of a few megabytes.  Each shard's suffixes are sorted by
their first words and every benchmark suffix is looked up by binary search.  From the places
found, the longest passage that a document shares with one item is extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.llm.scratch import saved, small_batches
from flowtable.llm.words import ALPHANUMERIC, hash_words, mix, text_slices

SHARD_BYTES = 4 << 20
LONGEST = "struct<start: long, length: long, item: string, item_start: long>"
_LONGEST_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())])


def _keys(ranks: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` ranks from each position on as byte strings that sort like the ranks."""
    rows = ranks[at[:, None] + np.arange(length)].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * length}").ravel()


class _Runs:
    """Hashes of a text's runs of words of any length, put together from those of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray):
        self.levels = [words]

    def hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the runs of ``length`` words from each place on."""
        level = length.bit_length() - 1
        for k in range(len(self.levels), level + 1):
            half = self.levels[-1]
            self.levels.append(_joined(half[:-(1 << k - 1)], half[1 << k - 1:]))
        return _joined(self.levels[level][at], self.levels[level][at + length - (1 << level)])


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(0xA0761D6478BD642F) + b)


class BenchmarkSuffixes:
    """Suffixes of benchmark items that begin a whole window, by window length.

    An item with at least ``window`` words has a window at each of its words that has enough
    words behind it; an item with fewer is one shorter window.
    """

    def __init__(self, ids: list, texts: list, window: int):
        hashes, starts = [], [0]
        for _, _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
            words, at = hash_words(data, offsets, ALPHANUMERIC)
            hashes.append(words)
            starts += (starts[-1] + at[1:]).tolist()
        words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        by_length: dict[int, list[tuple[int, int]]] = {}
        for item, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            length = min(window, b - a)
            if length:
                by_length.setdefault(length, []).extend((p, item) for p in range(a, b - length + 1))
        self.ids, self.words, self.starts, self.window = ids, words, np.array(starts), window
        self.tables, owners, self.first = [], [np.zeros(0, np.int64)], np.zeros(1, np.int64)
        for length, found in by_length.items():
            at, items = np.array(found).T
            known = np.unique(words[at[:, None] + np.arange(length)])
            ranks = (np.searchsorted(known, words) + 1) * np.isin(words, known)
            keys = _keys(ranks, at, length)
            order = np.argsort(keys, kind="stable")
            distinct, first = np.unique(keys[order], return_index=True)
            self.tables.append((length, known, distinct, len(self.first) - 1))
            self.first = np.concatenate((self.first, self.first[-1] + np.append(first[1:], len(keys))))
            owners.append(items[order])
        self.owners = np.concatenate(owners)  # of window w: those from first[w] to first[w + 1]

    def search(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(position, length, window)`` of every benchmark window among the shard's words."""
        doc_end = np.repeat(starts[1:], np.diff(starts))
        found = [np.zeros((3, 0), np.int64)]
        for length, known, windows, number in self.tables:
            slot = np.searchsorted(known, words)
            slot[slot == len(known)] = 0
            ranks = np.where(known[slot] == words, slot + 1, 0)
            # A suffix with an unknown word among its first ones equals no window.
            unknown = np.concatenate(([0], np.cumsum(ranks == 0)))
            at = np.arange(max(0, len(words) - length + 1))
            at = at[(unknown[at + length] == unknown[at]) & (at + length <= doc_end[at])]
            if not len(at):
                continue
            suffixes = _keys(ranks, at, length)
            order = np.argsort(suffixes)
            suffixes = suffixes[order]
            low, high = np.searchsorted(suffixes, windows), np.searchsorted(suffixes, windows, side="right")
            count = high - low
            rank = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            found.append(np.stack([at[order[rank]], np.full(len(rank), length), number + np.repeat(np.arange(len(count)), count)]))
        return tuple(np.concatenate(found, axis=1))

    def items_of(self, windows: np.ndarray) -> np.ndarray:
        """The items that hold any of the windows."""
        return np.unique(np.concatenate([self.owners[self.first[w]:self.first[w + 1]] for w in np.unique(windows).tolist()]))

    def longest(self, words: np.ndarray, places: np.ndarray, lengths: np.ndarray, items: np.ndarray, bound: int) -> dict:
        """The longest passage of ``words``, of at most ``bound`` words, that one of ``items`` holds."""
        items = np.array(sorted(items.tolist(), key=lambda i: (self.ids[i] is None, self.ids[i] or "", i)))
        sizes = self.starts[items + 1] - self.starts[items]
        ends = np.cumsum(sizes)
        own = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
        left = np.repeat(sizes, sizes) - own  # words of the item from each place on
        text, item_text = _Runs(words), _Runs(self.words[np.repeat(self.starts[items], sizes) + own])
        low = int(lengths.max())
        places = np.unique(places[lengths == low])

        def shared(length: int) -> tuple[int, int] | None:
            at, among = places[places + length <= len(words)], np.flatnonzero(left >= length)
            ours, theirs = text.hashes(at, length), item_text.hashes(among, length)
            both = np.flatnonzero(np.isin(ours, theirs))
            return (int(at[both[0]]), int(among[np.argmax(theirs == ours[both[0]])])) if len(both) else None

        best, high = shared(low), min(bound, int(sizes.max())) if low == self.window else low
        middle = high  # most often, all neighbouring hits are one passage
        while low < high:
            found = shared(middle)
            if found:
                low, best = middle, found
            else:
                high = middle - 1
            middle = (low + high + 1) // 2
        item = int(np.searchsorted(ends, best[1], side="right"))
        return {"start": best[0], "length": low, "item": self.ids[items[item]], "item_start": int(own[best[1]])}


def _first_longest(a: dict | None, b: dict) -> dict:
    return min((m for m in (a, b) if m), key=lambda m: (-m["length"], m["start"], m["item"] is None, m["item"] or "", m["item_start"]))


def _matches(block) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes: BenchmarkSuffixes = block.value
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text"), SHARD_BYTES):
                words, starts = hash_words(data, offsets, ALPHANUMERIC)
                rows = batch.slice(first, last - first)
                hits, items, longest = (rows.column(c).to_pylist() for c in ("hits", "items", "longest"))
                places, lengths, windows = suffixes.search(words, starts)
                order = np.argsort(places, kind="stable")
                places, lengths, windows = places[order], lengths[order], windows[order]
                cuts = np.searchsorted(places, starts)
                for doc in np.flatnonzero(np.diff(cuts)).tolist():
                    own = slice(cuts[doc], cuts[doc + 1])
                    inside = np.zeros(starts[doc + 1] - starts[doc] + 1, np.int64)
                    np.add.at(inside, places[own] - starts[doc], 1)
                    np.add.at(inside, places[own] + lengths[own] - starts[doc], -1)
                    inside = np.cumsum(inside) > 0
                    hits[doc] = np.union1d(hits[doc], np.flatnonzero(inside)).astype(np.int64).tolist()
                    found = suffixes.items_of(windows[own])
                    items[doc] = sorted({*items[doc], *(suffixes.ids[i] for i in found.tolist())} - {None})
                    gaps = np.flatnonzero(~inside)  # the last place is always one
                    longest[doc] = _first_longest(longest[doc], suffixes.longest(
                        words[starts[doc]:starts[doc + 1]], places[own] - starts[doc], lengths[own], found,
                        int(np.diff(gaps, prepend=-1).max()) - 1))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("text"), pa.array(np.diff(starts), pa.int64()),
                     pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string())), pa.array(longest, _LONGEST_TYPE)],
                    ["id", "text", "n_words", "hits", "items", "longest"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", window: int = 10, block_items: int = 20000,
                      keep_text: bool = False) -> DataFrame:
    """Words of each document that lie in a passage shared with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower
    case.  A passage counts from ``window`` consecutive words on; an item with fewer words
    counts as a whole.  Returns, for each row of ``docs``, ``id``, ``n_words``, ``hits`` (the
    positions of the shared words, in order), ``items`` (the ids, as strings, of the items
    they come from, sorted) and ``longest``: where the longest passage that a single item holds
    starts in the document, its ``length`` in words, its ``item`` and where it starts there (of
    several, the first in the document, then that of the first item; null if there is none).
    With ``keep_text``, also the ``text``.

    The benchmark is read in blocks of ``block_items`` items, each searched for in all
    documents, so no block sent to the executors grows with it.  Null texts have no words;
    items without words match nothing.  The words of an item without an id count as shared,
    but ``items`` doesn't list it.
    """
    spark = docs.sparkSession
    small_batches(spark)
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.lit(None).cast("array<long>").alias("hits"), F.lit(None).cast("array<string>").alias("items"),
                        F.lit(None).cast(LONGEST).alias("longest"))
    found = found.withColumns({c: F.coalesce(c, F.array().cast(t)) for c, t in (("hits", "array<long>"), ("items", "array<string>"))})
    items = benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(text_column).alias("text")).dropna(subset="text")
    ids, texts, searched = [], [], 0
    rows = items.toLocalIterator()
    while True:
        row = next(rows, None)
        if row is not None:
            ids.append(row["id"])
            texts.append(row["text"])
        if (row is None and (ids or not searched)) or len(ids) == block_items:
            if searched:
                found = saved(found, "benchmark-matches")
            block = spark.sparkContext.broadcast(BenchmarkSuffixes(ids, texts, window))
            found = found.mapInArrow(_matches(block), found.schema)
            ids, texts, searched = [], [], searched + 1
        if row is None:
            break
    return found.select("id", *["text"] * keep_text, "n_words", "hits", "items", "longest")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text shares a passage with ``benchmark`` (see
    :func:`benchmark_matches`); all columns stay."""
    places = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != text_column}
    packed = docs.select(F.struct(F.lit(0).alias("row"), *[F.col(f"`{c}`").alias(p) for c, p in places.items()]).alias("row"), text_column)
    clean = benchmark_matches(packed, benchmark, "row", text_column, keep_text=True, **options).where("size(hits) = 0")
    return clean.select([F.col("id")[places[c]].alias(c) if c in places else F.col("text").alias(c) for c in docs.columns])
