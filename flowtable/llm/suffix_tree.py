"""Scores of texts under a probabilistic suffix tree of their words.

The tree's states are frequent runs of words whose next word is distributed differently than
after the run's own suffix.  A word's probability comes from the longest state that ends
right before it, smoothed with those of its shorter suffixes and, at the root, with the
add-one share of the word in all training tokens.

The tree is a Spark table, so it may grow with the corpus.  Its logarithms are stored as
weights that add up.  With ``c`` a state, ``s`` a word and ``c'`` the suffix of ``c``::

    log p(s | c) = log p(s | c') + backoff(c) + surplus(c s)

where ``surplus`` is 0 for runs that aren't frequent.  Every occurrence of ``c`` in a text has
exactly one next word.  So a text's score is the sum of one weight for each run in it, and
runs can be looked up by a join, in any order.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.llm.phrases import _marked, _marks
from flowtable.llm.scratch import saved, small_batches
from flowtable.llm.words import NON_SPACE, hash_words, mix, text_slices

#: The hash of the token that ends every text.
END = np.uint64(0x5851F42D4C957F2D)
_FACTOR = np.uint64(0xA0761D6478BD642F)


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a slice after one leading end token, and where rows begin."""
    words, starts = hash_words(data, offsets, NON_SPACE)
    starts = starts + np.arange(len(starts)) + 1
    tokens = np.full(starts[-1], END)
    inside = np.ones(len(tokens), bool)
    inside[starts - 1] = False
    tokens[inside] = words
    return tokens, starts


def _joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The key of a run from those of the run without its last and without its first word."""
    return mix(context * _FACTOR + suffix)


def run_ends(tokens: np.ndarray, size: int) -> np.ndarray:
    """Where runs of ``size`` tokens end.  An end token may begin or end a run, not be inside."""
    whole = np.ones(len(tokens), bool)
    whole[:max(size - 1, 1)] = False
    for back in range(1, size - 1):
        whole[back:] &= tokens[:-back] != END
    return np.flatnonzero(whole)


def _find_words(tokens: np.ndarray) -> tuple[np.ndarray]:
    return tokens[1:],


def _find_runs(size: int, table, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context and suffix of each run of ``size`` tokens whose context and suffix are frequent."""
    parts = tokens
    for _ in range(size - 2):
        parts = np.concatenate((parts[:1], _joined(parts[:-1], parts[1:])))
    frequent = _marked(table.value, parts)
    at = run_ends(tokens, size)
    at = at[frequent[at] & frequent[at - 1]]
    return parts[at - 1], parts[at]


def _add_up(words: np.ndarray) -> pa.RecordBatch:
    words, n = np.unique(words, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["key", "n"])


def group_runs(busy: np.ndarray, context: np.ndarray, suffix: np.ndarray) -> pa.RecordBatch:
    """One row for each context, with its different suffixes and how often each occurs.

    A context is so sent once, not with each of its suffixes.  Those in ``busy`` have up to 64
    rows, told apart by ``part``, which depends on the suffix alone.
    """
    order = np.lexsort((suffix, context))
    context, suffix = context[order], suffix[order]
    first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (suffix[1:] != suffix[:-1]))[:len(order)])
    n = np.diff(first, append=len(order))
    context, suffix = context[first], suffix[first]
    part = np.where(np.isin(context, busy), suffix >> np.uint64(58), np.uint64(0)).astype(np.int32)
    rows = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (part[1:] != part[:-1]))[:len(n)])
    ends = pa.array(np.append(rows, len(n)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(context[rows].view(np.int64)), pa.array(part[rows]), pa.ListArray.from_arrays(ends, pa.array(suffix.view(np.int64))),
         pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int32)))], ["context", "part", "suffix", "n"])


def _found(texts: DataFrame, find, merge, schema: str, limit: int = 2 << 20) -> DataFrame:
    """What ``find`` finds in the texts, put together by ``merge`` once per ``limit`` finds."""
    def flush(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        rows = merge(*(np.concatenate(c) for c in zip(*held)))
        for i in range(0, len(rows), 1 << 16):
            yield rows.slice(i, 1 << 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                held.append(find(token_stream(data, offsets)[0]))
                size += len(held[-1][0])
                if size >= limit:
                    yield from flush(held)
                    held, size = [], 0
        if size:
            yield from flush(held)

    return texts.mapInArrow(run, schema)


def _count_words(texts: DataFrame) -> DataFrame:
    return _found(texts, _find_words, _add_up, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _count_runs(texts: DataFrame, size: int, shorter: DataFrame, tokens: int) -> DataFrame:
    """How often each run of ``size`` tokens occurs whose context and suffix are in ``shorter``."""
    spark = texts.sparkSession
    table = spark.sparkContext.broadcast(_marks(shorter.select(F.col("key").alias("print"))))
    # At most a thousand contexts can make up more than a thousandth of all tokens each.
    busy = shorter.where(F.col("n") > tokens / 1000).select("key").toArrow()["key"].to_numpy().view(np.uint64)
    runs = _found(texts, functools.partial(_find_runs, size, table), functools.partial(group_runs, busy),
                  "context long, part int, suffix array<long>, n array<int>")
    return (runs.repartition("context", "part").selectExpr("context", "part", "inline(arrays_zip(suffix, n))")
            .groupBy("context", "part", "suffix").agg(F.sum("n").alias("n")).drop("part"))


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        context, suffix = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "suffix"))
        yield pa.RecordBatch.from_arrays([pa.array(_joined(context, suffix).view(np.int64)), *batch.columns],
                                         ["key", "context", "suffix", "n"])


def _grow(runs: DataFrame, shorter: DataFrame, divergence: float, prior: float) -> tuple[DataFrame, DataFrame]:
    """States among the contexts of ``runs``, and the runs with their chances and weights.

    A context is a state if its next words diverge from its suffix's by ``divergence`` nats a
    word.  ``prior`` is how many words the suffix's distribution counts for in addition to
    those after the context that belong to no frequent run.
    """
    runs = saved(runs.join(shorter.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
                 .join(shorter.select(F.col("key").alias("suffix"), F.col("chance").alias("shorter")), "suffix"), "tree-runs")
    states = (runs.groupBy("context", "total")
              .agg(F.sum("n").alias("seen"), F.sum(F.expr("n * ln(n / total / shorter)")).alias("gain"))
              .where(F.col("gain") >= F.col("total") * divergence)
              .withColumn("spare", F.expr("greatest(total - seen, 0)") + F.lit(float(prior)))
              .select("context", F.col("total").alias("n"), "spare", (F.col("spare") + F.col("seen")).alias("whole"),
                      F.expr("log10(spare / (spare + seen))").alias("backoff")))
    grown = (runs.join(states.drop("n"), "context", "left")
             .withColumn("chance", F.expr("coalesce((n + spare * shorter) / whole, shorter)"))
             .select("key", "n", "chance", F.expr("coalesce(log10(chance / shorter) - backoff, 0D)").alias("weight")))
    return states, saved(grown, "tree-level")


def _most_frequent(entries: DataFrame, limit: int) -> DataFrame:
    """The entries from the smallest count on that at most ``limit`` reach, by quarter powers of two."""
    steps = entries.groupBy(F.floor(F.log2("n") * 4).alias("step")).agg(F.min("n").alias("least"), F.count("*").alias("k"))
    least, held = None, 0
    for row in steps.orderBy(F.desc("step")).collect():
        held += row["k"]
        if held > limit:
            break
        least = row["least"]
    return entries.where(F.col("n") >= F.lit(least))


class _Weights:
    """The most frequent entries of the tree, and marks for all others."""

    def __init__(self, entries: DataFrame, limit: int):
        top = _most_frequent(entries, limit).select("key", "base", "weight").toArrow()
        keys = top["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2 ** 64 - 1))
        self.base, self.weight = (np.append(top[c].to_numpy()[order], 0.0) for c in ("base", "weight"))
        # Each entry has two marks, from either half of its key, so that few other runs have both.
        self.marks = _marks(entries.select(F.explode(F.expr("array(key, shiftleft(key, 32))")).alias("print")))

    def find(self, tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each place: whether its word is known, its base score and the weights of all runs
        that end there; then places and keys of what may be among the other entries."""
        known, base, weight = np.zeros(len(tokens), np.int64), np.zeros(len(tokens)), np.zeros(len(tokens))
        places, others, keys = [], [], tokens
        for size in range(1, longest + 1):
            if size > 1:
                keys = np.concatenate((keys[:1], _joined(keys[:-1], keys[1:])))
            at = run_ends(tokens, size)
            at = at[_marked(self.marks, keys[at])]
            at = at[_marked(self.marks, keys[at] << np.uint64(32))]
            own = keys[at]
            entry = np.searchsorted(self.keys[:-1], own)
            here = self.keys[entry] == own
            found, entry = at[here], entry[here]
            weight[found] += self.weight[entry]
            if size == 1:
                base[found] = self.base[entry]
                known[found] = 1
            places.append(at[~here])
            others.append(own[~here])
        places, others = np.concatenate(places), np.concatenate(others)
        order = np.argsort(places, kind="stable")
        return known, base, weight, places[order], others[order]


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", depth: int = 2,
                least: int = 16, divergence: float = 0.01, prior: float = 5, at_hand: int = 1 << 20) -> DataFrame:
    """Score all texts of ``docs`` with a tree learned from those that aren't ``held_out``.

    Tokens are the white-space separated words, with A to Z in lower case, and one end for
    each text.  All words are counted, and all runs of up to ``depth + 1`` words that occur
    ``least`` times, however large the corpus is.  The tree stays distributed.  Tasks hold its
    ``at_hand`` most frequent entries and look the others up with a join, so no key of that
    join is a frequent one.

    Returns, for each row, ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (log10 of the text's chance by add-one
    word shares alone) and ``score`` (by the tree).  A null text counts as empty, a null
    ``held_out`` as false.  Without any training text all words are unknown.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col(text_column).alias("text"))
    training = texts.where("NOT held_out").select("text")
    words = saved(_count_words(training), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    room = float(tokens + distinct + 1)

    level = words.where(F.col("n") >= least).withColumn("chance", (F.col("n") + 1) / F.lit(room))
    entries = [words.select("key", "n", F.log10((F.col("n") + 1) / F.lit(room)).alias("base"), F.lit(0.0).alias("weight"))]
    for size in range(2, depth + 2):
        runs = _count_runs(training, size, level, tokens).where(F.col("n") >= least)
        states, level = _grow(runs.mapInArrow(_with_keys, "key long, context long, suffix long, n long"), level, divergence, prior)
        entries += [states.select(F.col("context").alias("key"), "n", F.lit(0.0).alias("base"), F.col("backoff").alias("weight")),
                    level.select("key", "n", F.lit(0.0).alias("base"), "weight")]
    tree = saved(functools.reduce(DataFrame.unionAll, entries).groupBy("key")
                 .agg(F.max("n").alias("n"), F.sum("base").alias("base"), F.sum("weight").alias("weight"))
                 .where("base <> 0 OR weight <> 0"), "suffix-tree")
    sent = spark.sparkContext.broadcast(_Weights(tree, at_hand))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                found, starts = token_stream(data, offsets)
                *sums, places, others = sent.value.find(found, depth + 1)
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("held_out"), pa.array(np.diff(starts)),
                     *(pa.array(np.add.reduceat(s, starts[:-1])) for s in sums),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(places, starts), pa.int32()), pa.array(others.view(np.int64)))],
                    ["id", "held_out", "n_tokens", "known", "base", "weight", "others"])

    id_type = texts.schema["id"].dataType.simpleString()
    scored = saved(texts.mapInArrow(run, f"id {id_type}, held_out boolean, n_tokens long, known long, base double, weight double, "
                                         "others array<long>").withColumn("row", F.monotonically_increasing_id()), "scores")
    rest = (scored.select("row", F.explode("others").alias("key")).join(tree.drop("n"), "key").groupBy("row")
            .agg(F.count_if(F.col("base") < 0).alias("more_known"), F.sum("base").alias("more_base"), F.sum("weight").alias("more_weight")))
    both = lambda name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
    base = both("base") - (F.col("n_tokens") - both("known")) * F.log10(F.lit(room))
    return scored.join(rest, "row", "left").select(
        "id", "held_out", "n_tokens", both("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + both("weight")).alias("score"))
