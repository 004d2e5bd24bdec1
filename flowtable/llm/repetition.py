"""Periodic runs: stretches of text in which the same words come again and again.

Short periods are found by comparing every word with the one a fixed distance on.  For long
ones, all sequences of a scale's length get a hash, and the smallest hash of every window is
marked.  Inside a run the marks repeat at the distance of its period, so two marks with
equal hashes, one period of the scale apart, are grown into a run in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.llm.scratch import small_batches, with_columns
from flowtable.llm.words import mix

#: A run repeats its period at least so many times; the windows below rely on four or more.
TIMES = 4
#: Periods up to this one are looked for directly.  It is a power of two.
SHORT = 8
_U = np.uint64
_BASE = 0xC2B2AE3D27D4EB4F
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _stretches(words: np.ndarray, period: int, least: int) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of all stretches of at least ``least`` words with the given period."""
    if len(words) <= period:
        return iter(())
    same = np.concatenate(([False], words[period:] == words[:-period], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    long = edges[1::2] - edges[::2] >= least - period
    return zip(edges[::2][long].tolist(), (edges[1::2][long] + period).tolist())


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common from their start."""
    at, size, n = 0, 64, min(len(a), len(b))
    while at < n:
        differs = a[at:min(at + size, n)] != b[at:min(at + size, n)]
        if differs.any():
            return at + int(differs.argmax())
        at, size = at + size, size * 2
    return n


def _slide(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over every window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def _equal_marks(words: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Where marked sequences of ``scale`` words start that occur again, and how far on."""
    n, width = len(words), scale // 2
    if n < 2 * scale:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    powers, back = (np.full(n, base, _U) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    powers[0] = back[0] = 1
    sums = np.concatenate((np.zeros(1, _U), np.cumsum(mix(words.view(_U)) * np.multiply.accumulate(powers))))
    hashes = mix((sums[scale:] - sums[:-scale]) * np.multiply.accumulate(back)[:n - scale + 1])
    smallest = _slide(hashes, width, np.minimum)
    # A hash is marked if it is the smallest of any window that holds it.
    edge = np.zeros(width - 1, _U)
    marked = np.flatnonzero(_slide(np.concatenate((edge, smallest, edge)), width, np.maximum) == hashes)
    order = marked[np.argsort(hashes[marked], kind="stable")]
    again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    return order[again], order[again + 1] - order[again]


def periodic_runs(texts: list[np.ndarray], least: int = 6) -> list[list[tuple[int, int, int]]]:
    """All runs ``(start, length, period)`` of each text, by start and period.

    Texts are arrays of word numbers from 0 on.  A run keeps its smallest period at least
    four times and has ``least`` words or more, and no neighbouring word continues it.
    """
    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    left, scale = [i for i, t in enumerate(texts) if len(t) >= max(least, TIMES)], 2 * SHORT
    while left:
        # One sequence of all texts; a number of its own after each keeps them apart.
        starts = np.cumsum([0] + [len(texts[i]) + 1 for i in left])
        words = np.concatenate([part for k, i in enumerate(left) for part in (texts[i], [-1 - k])]).astype(np.int64)

        def keep(start: int, end: int, period: int) -> None:
            k = int(np.searchsorted(starts, start, side="right")) - 1
            place = (start - int(starts[k]), end - int(starts[k]))
            runs = found[left[k]]
            runs[place] = min(period, runs.get(place, period))

        if scale == 2 * SHORT:
            for period in range(1, SHORT + 1):
                for start, end in _stretches(words, period, max(least, TIMES * period)):
                    keep(start, end, period)
        at, apart = _equal_marks(words, scale)
        near = (apart > scale // 2) & (apart <= scale)
        seen: dict[int, int] = {}
        for i, period in sorted(zip(at[near].tolist(), apart[near].tolist())):
            if i < seen.get(period, 0):
                continue
            end = i + period + _reach(words[i:], words[i + period:])
            start = i - _reach(words[:i][::-1], words[:i + period][::-1])
            seen[period] = end - period
            if end - start >= max(least, TIMES * period):
                keep(start, end, period)
        # Runs of longer periods leave marks that are further apart.
        far = np.unique(np.searchsorted(starts, at[apart > scale], side="right") - 1)
        left = [left[k] for k in far.tolist() if len(texts[left[k]]) > TIMES * scale]
        scale *= 2
    return [sorted((start, end - start, period) for (start, end), period in runs.items()) for runs in found]


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def collapse_runs(docs: DataFrame, text_column: str = "text", least: int = 6) -> DataFrame:
    """Find the periodic runs of every whole text and cut each down to its first period.

    Words are what ASCII white space separates.  The text column gives way to ``runs`` (an
    array of ``start``, ``length`` and ``period``, in words, by start) and ``collapsed``: the
    words that no run holds after its first period, joined by blanks.  All other columns
    stay, but for those of these names.  Null and empty texts have no runs.
    """
    small_batches(docs.sparkSession)
    docs = docs.drop(*({"runs", "collapsed"} - {text_column}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode().split() for t in batch.column(batch.schema.names.index(text_column)).to_pylist()]
            number = _Numbers().__getitem__
            runs = periodic_runs([np.fromiter(map(number, t), np.int64, len(t)) for t in texts], least)
            for i, own in enumerate(runs):
                if own:
                    kept = np.ones(len(texts[i]), bool)
                    for start, length, period in own:
                        kept[start + period:start + length] = False
                    texts[i] = [texts[i][k] for k in np.flatnonzero(kept).tolist()]
            yield with_columns(batch, text_column, {"runs": runs, "collapsed": [b" ".join(t).decode() for t in texts]},
                               {"runs": RUNS, "collapsed": pa.string()}, keep_text=False)

    schema = (docs.drop(text_column)
              .withColumn("runs", F.lit(None).cast("array<struct<start: bigint, length: bigint, period: bigint>>"))
              .withColumn("collapsed", F.lit(None).cast("string")))
    return docs.mapInArrow(run, schema.schema)


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row for each document (``doc_id``, ``text``): how many runs it has, the run that
    repeats most often, and digests of all runs and of the text without them.

    ``exponent_milli`` is a thousand times length by period, rounded down.  Of runs that
    repeat equally often, the first counts.  Documents without runs have nulls there.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    more = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    best = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), more)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
                        ).select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                                 F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                                 "runs_sha256", "collapsed_sha256")
