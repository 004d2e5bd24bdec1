"""A quality score for documents from gradient-boosted trees over plain text statistics.

The trees are grown on histograms of the statistics and flattened into arrays, so that a
whole batch of documents walks down each tree in a few numpy steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.llm.scratch import small_batches, with_columns
from flowtable.llm.words import NON_SPACE, byte_class, hash_words, shingle_sets, text_slices

NEWLINE = ~byte_class((0x0A, 0x0A))
#: Bytes whose shares of the text are statistics, one for each group.
GROUPS = [byte_class(*((ord(c), ord(c)) for c in group)) for group in
          (".!?", ",;:", "|\t", "#*$%&@^~=+_", "<>{}[]()\\/", "\"'`", "-", "\n", " ")]
GROUPS += [byte_class((0x30, 0x39)), byte_class((0x41, 0x5A)), byte_class((0x61, 0x7A)), byte_class((0x80, 0xFF))]


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text of a slice; an empty text has zeros throughout."""
    rows = len(offsets) - 1
    size = np.diff(offsets)
    words, word_at = hash_words(data, offsets, NON_SPACE)
    n_words = np.diff(word_at)
    lines, line_at = hash_words(data, offsets, NEWLINE)
    n_lines = np.diff(line_at)
    share = lambda part, whole: part / np.maximum(whole, 1)
    out = [np.log1p(size), np.log1p(n_words), share(size, n_words), share(n_words, n_lines)]
    for hashes, at, k in ((words, word_at, 1), (words, word_at, 2), (lines, line_at, 1)):
        out.append(share(np.diff(shingle_sets(hashes, at, k)[1]), np.diff(at)))
    for group in GROUPS:
        counts = np.concatenate(([0], np.cumsum(group[data], dtype=np.int64)))[offsets]
        out.append(share(np.diff(counts), size))
    return np.stack(out, axis=1) if rows else np.zeros((0, 7 + len(GROUPS)))


class BoostedTrees:
    """Binary log-loss boosting over binned columns; nodes of all trees lie in flat arrays."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.15,
                 bins: int = 64, least_weight: float = 4.0, penalty: float = 1.0):
        self.depth = depth
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else []
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        nodes = 2 ** (depth + 1) - 1
        self.feature = np.zeros((trees, nodes), np.int64)
        self.limit = np.full((trees, nodes), np.inf)
        self.value = np.zeros((trees, nodes))
        if len(np.unique(y)) < 2:
            self.feature, self.limit, self.value = self.feature[:0], self.limit[:0], self.value[:0]
            return
        binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(self.cuts, x.T)], axis=1)
        width = bins + 1
        flat = binned + np.arange(x.shape[1]) * width
        margin = np.full(len(y), self.base)
        for t in range(trees):
            p = 1 / (1 + np.exp(-margin))
            slope, weight = y - p, p * (1 - p)
            at = np.zeros(len(y), np.int64)
            for level in range(depth + 1):
                for node in range(2 ** level - 1, 2 ** (level + 1) - 1):
                    rows = np.flatnonzero(at == node)
                    g, h = slope[rows].sum(), weight[rows].sum()
                    self.value[t, node] = rate * g / (h + penalty)
                    if level == depth or h < 2 * least_weight:
                        continue
                    cells = flat[rows].ravel()
                    sums = [np.bincount(cells, np.repeat(v[rows], x.shape[1]), width * x.shape[1])
                            .reshape(-1, width).cumsum(axis=1) for v in (slope, weight)]
                    gl, hl = sums
                    gain = gl ** 2 / (hl + penalty) + (g - gl) ** 2 / (h - hl + penalty) - g ** 2 / (h + penalty)
                    gain[(hl < least_weight) | (h - hl < least_weight)] = 0
                    column, cut = np.unravel_index(np.argmax(gain), gain.shape)
                    if gain[column, cut] > 1e-9 and cut < len(self.cuts[column]):
                        self.feature[t, node], self.limit[t, node] = column, self.cuts[column][cut]
                        at[rows] = 2 * node + 1 + (binned[rows, column] > cut)
                if level < depth:  # a node without a split sends all its rows on to the left
                    stay = at < 2 ** (level + 1) - 1
                    at[stay] = 2 * at[stay] + 1
            margin += self.value[t, at]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        margin = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > limit[at])
            margin += value[at]
        return 1 / (1 + np.exp(-margin))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", max_rows: int = 20000) -> BoostedTrees:
    """Learn to score texts from the labelled documents among ``docs``.

    At most ``max_rows`` labelled ids are used, those with the smallest hashes; an id with
    several labels counts with its largest.  Only the text's statistics are inputs.  Without
    labels of both kinds the model gives every text the same score.
    """
    small_batches(docs.sparkSession)
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).dropna()
              .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, last - first), batch.column("label").slice(first, last - first),
                     pa.array(list(text_statistics(data, offsets)), pa.list_(pa.float64()))], ["id", "label", "stats"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = texts.join(F.broadcast(chosen), "id")  # at most max_rows ids
    rows = known.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, label double, stats array<double>")
    rows = rows.groupBy("id").agg(F.max("label"), F.max("stats")).orderBy("id").collect()
    return BoostedTrees(np.array([r[2] for r in rows]).reshape(len(rows), -1), np.array([r[1] for r in rows]))


def score_quality(docs: DataFrame, model: BoostedTrees, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher where label 1 is likelier.

    Every text is scored whole; a null text counts as empty.  A ``score`` column that
    ``docs`` has already is replaced.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score") if text_column != "score" else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(text_statistics(data, offsets)) for _, _, data, offsets
                      in text_slices(batch.column(batch.schema.names.index(text_column)))]
            yield with_columns(batch, text_column, {"score": np.concatenate(scores or [np.zeros(0)])},
                               {"score": pa.float64()}, keep_text)

    schema = (docs if keep_text else docs.drop(text_column)).withColumn("score", F.lit(None).cast("double"))
    return docs.mapInArrow(run, schema.schema)
