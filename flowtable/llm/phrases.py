"""Set phrases: runs of words that occur together far more often than chance would have it.

Texts become blocks of word numbers once.  Every run of words in a block then has a
Rabin-Karp fingerprint, a difference of two sums over the block.  Spark adds up how often each
fingerprint occurs and keeps a block that holds it.  From three words on, a run is only
counted where both runs one word shorter are frequent.  Only frequent runs are read back
from their blocks as text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtable.llm.scratch import saved, small_batches
from flowtable.llm.words import NON_SPACE, hash_words, mix

#: No phrase goes across one of these: . , ; : ! ? and line ends.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(BREAKS + bytes(range(0x41, 0x5B)), b"." * len(BREAKS) + bytes(range(0x61, 0x7B)))
_U = np.uint64
_BASE = 0xD6E8FEB86659FD93
#: Frequent fingerprints are remembered in a table of 2**27 bits (16 MB), whatever their number.
#: A full table lets more runs through to be counted, but never drops a frequent one.
TABLE_BITS = 27
BLOCKS = "lang string, vocabulary string, numbers binary, n_words long"
BLOCK_TYPES = pa.schema([("lang", pa.string()), ("vocabulary", pa.string()), ("numbers", pa.binary()), ("n_words", pa.int64())])
COUNTS = pa.schema([("print", pa.int64()), ("check", pa.int32()), ("n", pa.int64()), ("block", pa.int64())])


class _Numbers(dict):
    """Numbers for words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block for each language of a batch; number 0 is a break."""
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts.setdefault(lang, []).append(text.encode())
        for lang, parts in texts.items():
            words = b".".join(parts).translate(_PLAIN).replace(b".", b" . ").split()
            numbers = _Numbers({b".": 0})
            coded = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
            row = [[lang], [b" ".join(numbers).decode()], [coded.tobytes()], [int(np.count_nonzero(coded))]]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, BLOCK_TYPES)], schema=BLOCK_TYPES)


class _Block:
    """Fingerprints of the runs of words in one block."""

    def __init__(self, lang: str, vocabulary: str, numbers: bytes):
        self.numbers = np.frombuffer(numbers, np.int32)
        n, words = len(self.numbers), np.frombuffer(vocabulary.encode(), np.uint8)
        seed = int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")
        self.hashes = mix(hash_words(words, np.array([0, len(words)]), NON_SPACE)[0] ^ _U(seed))
        self.breaks = np.concatenate(([0], np.cumsum(self.numbers == 0)))
        powers, self.back = (np.full(n + 1, base, _U) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        powers[0] = self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.zeros(n + 1, _U)
        np.cumsum(self.hashes[self.numbers] * np.multiply.accumulate(powers)[:n], out=self.sums[1:])

    def prints(self, at: np.ndarray, words: int) -> np.ndarray:
        """Fingerprints of the runs of ``words`` words that start at the places ``at``."""
        return mix((self.sums[at + words] - self.sums[at]) * self.back[at] + _U(words))

    def runs(self, words: int, table: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different runs of ``words`` words without a break: the first place of each, its
        fingerprint and how often it occurs.  With a ``table``, only runs count whose parts of
        one word less are both marked there."""
        at = np.arange(max(len(self.numbers) - words + 1, 0))
        at = at[self.breaks[at + words] == self.breaks[at]]
        for shift in (0, 1) if table is not None else ():
            at = at[_marked(table, self.prints(at + shift, words - 1))]
        prints, first, own, n = np.unique(self.prints(at, words), return_index=True, return_inverse=True, return_counts=True)
        if any((self.numbers[at + k] != self.numbers[at[first] + k][own]).any() for k in range(words)):
            # Other words with the same fingerprint: count by the words themselves.
            _, first, n = np.unique(self.numbers[at[:, None] + np.arange(words)], axis=0, return_index=True, return_counts=True)
            prints = self.prints(at[first], words)
        return at[first], prints, n

    def checks(self, at: np.ndarray, words: int) -> np.ndarray:
        """A second, unrelated fingerprint of 32 bits."""
        check = np.zeros(len(at), _U)
        for k in range(words):
            check = mix(check ^ self.hashes[self.numbers[at + k]])
        return check.astype(np.uint32).view(np.int32)


def _slots(prints: np.ndarray) -> np.ndarray:
    return (prints >> _U(64 - TABLE_BITS)).astype(np.int64)


def _marked(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slots = _slots(prints)
    return (table[slots >> 6] >> (slots & 63).astype(_U)) & _U(1) != 0


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list]:
    for batch in batches:
        for row in zip(*(batch.column(c) for c in columns)):
            yield [value.as_py() for value in row]


def _frequent(blocks: DataFrame, words: int, table, least: int) -> DataFrame:
    """Runs of ``words`` words that occur ``least`` times, by fingerprint, with a block that holds them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, *row in _rows(batches, "block", "lang", "vocabulary", "numbers"):
            block = _Block(*row)
            at, prints, n = block.runs(words, table and table.value)
            columns = prints.view(np.int64), block.checks(at, words), n, np.full(len(n), number)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, COUNTS)], schema=COUNTS)

    return (blocks.mapInArrow(count, "print long, check int, n long, block long").groupBy("print", "check")
            .agg(F.sum("n").alias("n"), F.min("block").alias("block")).where(F.col("n") >= least)
            .select(F.lit(words).alias("words"), "print", "check", "n", "block"))


def _marks(prints: DataFrame) -> np.ndarray:
    """The table that marks ``prints``, as 64-bit words.  Spark puts the bits together; at most
    2**21 words come to the driver."""
    slot = F.shiftrightunsigned("print", 64 - TABLE_BITS)
    words = prints.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - TABLE_BITS}) & 63 AS int))")).alias("bits")).toArrow()
    table = np.zeros(1 << TABLE_BITS - 6, _U)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(_U)
    return table


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted runs of every block."""
    for lang, vocabulary, numbers, wanted in _rows(batches, "lang", "vocabulary", "numbers", "wanted"):
        block, vocabulary, phrases, counts = _Block(lang, vocabulary, numbers), vocabulary.split(" "), [], []
        for words in {run["words"] for run in wanted}:
            own = {(run["print"], run["check"]): run["n"] for run in wanted if run["words"] == words}
            at = np.arange(len(block.numbers) - words + 1)
            prints = block.prints(at, words).view(np.int64)
            at = at[np.isin(prints, np.array([p for p, _ in own]))]
            for place, *key in zip(at.tolist(), prints[at].tolist(), block.checks(at, words).tolist()):
                if (n := own.pop(tuple(key), None)) is not None:
                    phrases.append(" ".join([vocabulary[i] for i in block.numbers[place:place + words].tolist()]))
                    counts.append(n)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(phrases, pa.string()),
                                          pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, lang: Column | None = None,
                     text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Count the runs of 1 to ``longest`` words that occur at least ``least`` times.

    Words are what blanks and tabs separate, with ``A`` to ``Z`` in lower case; no run crosses
    one of ``BREAKS``.  Overlapping occurrences all count.  Each value of ``lang`` (default:
    the column of that name) is counted by itself; null counts as ``und``.  Null and empty
    texts have no words, and repeated rows count each time.

    Returns ``(lang, phrase, n)`` and the word totals ``(lang, n_words)``.
    """
    spark: SparkSession = docs.sparkSession
    small_batches(spark)
    lang = F.col("lang") if lang is None else lang
    texts = docs.select(F.coalesce(lang.cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(text_column, F.lit("")).alias("text"))
    blocks = texts.mapInArrow(_encode, BLOCKS).withColumn("block", F.monotonically_increasing_id())
    blocks, table, frequent = saved(blocks, "phrase-blocks", "zstd"), None, []
    for words in range(1, longest + 1):
        frequent.append(saved(_frequent(blocks, words, table, least), "phrase-prints"))
        if 1 < words < longest:
            table = spark.sparkContext.broadcast(_marks(frequent[-1]))
    # A block is wanted for no more runs than it holds.
    wanted = functools.reduce(DataFrame.unionAll, frequent).groupBy("block").agg(
        F.collect_list(F.struct("words", "print", "check", "n")).alias("wanted"))
    counts = blocks.drop("n_words").join(wanted, "block").mapInArrow(_spell, "lang string, phrase string, n long")
    return saved(counts, "phrase-counts"), blocks.groupBy("lang").agg(F.sum("n_words").alias("n_words"))


def score_phrases(counts: DataFrame, totals: DataFrame, percent: int = 100) -> DataFrame:
    """Score every phrase of two words or more by how far it exceeds chance.

    A phrase that occurs ``a`` times among ``n`` words, cut into parts that occur ``l`` and
    ``r`` times, scores ``floor(1000 * a * n / (l * r))``; its lowest-scoring cut counts, the
    first of equals.  Phrases that lie inside a longer one with at least ``percent`` per cent
    of their count are left out.  Takes the tables of :func:`frequent_phrases`; all arithmetic
    is exact up to 38 digits.
    """
    size = F.size(F.split("phrase", " ", -1))
    phrases = counts.withColumn("size", size).where("size > 1")
    # What holds a phrase also holds one that is a single word longer and no rarer.
    parts = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    inside = (phrases.where("size > 2").select("lang", parts.alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (phrases.join(inside, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("longer") * 100 < F.col("n") * percent, F.lit(True))).drop("longer"))
    cuts = kept.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("first"), F.expr("substring_index(phrase, ' ', cut - size)").alias("rest"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    whole = lambda c: f"cast({c} AS decimal(19, 0))"
    score = F.expr(f"(1000 * ({whole('n')} * {whole('n_words')})) div ({whole('l')} * {whole('r')})")
    best = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    return (scored.groupBy("lang", "phrase", F.col("n").alias("a"), F.col("n_words").alias("n")).agg(best)
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def top_phrases(docs: DataFrame, k: int = 2000, **options) -> DataFrame:
    """The ``k`` highest-scoring phrases of each language with their ``rank`` from 1; ties go
    to the more frequent phrase, then to the first in byte order (see the functions above)."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(*frequent_phrases(docs, **options)).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k)
