"""Count and delta triggers and eviction over keyed rows in arrival order.

A trigger fires at chosen rows of a key; its *pane* is the set of rows it emits.  Nothing
here buffers panes: pane sizes and sums are running aggregates (skew-safe prefix scans) read
at the firing rows, or grouped aggregates over pane numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable import session
from flowtable.operators.scan import DEFAULT_ROWS_PER_CHUNK, Running, chunk_cuts, running


def _position_and_sums(df, keys, order_col, value_col, extra=(), cuts=None):
    specs = [Running("_pos", "count", F.lit(1)), Running("_sum", "sum", F.col(value_col)), *extra]
    return running(df, keys, order_col, specs, cuts=cuts)


def count_trigger(df: DataFrame, keys: list[str], order_col: str, value_col: str, n: int) -> DataFrame:
    """Fire at every ``n``-th row of a key, emitting the aggregate of all rows so far."""
    r = _position_and_sums(df, keys, order_col, value_col)
    fired = r.where(F.col("_pos") % n == 0)
    return fired.select(*keys, (F.col("_pos") / n).cast("long").alias("firing_no"), order_col,
                        F.col("_pos").alias("events"), F.col("_sum").alias("val_sum"))


def evicting_count_trigger(df: DataFrame, keys: list[str], order_col: str, value_col: str, n: int,
                           evict: Column, after_firing: bool = False) -> DataFrame:
    """Count trigger whose panes drop rows matching ``evict``.

    Before-firing eviction removes matching rows before every firing, so pane ``k`` is the
    non-matching rows among the first ``k * n``.  After-firing eviction shows a matching row
    once, in the first firing that includes it: pane ``k`` adds the matching rows among
    positions ``k * n - n + 1`` to ``k * n``.
    """
    match = F.coalesce(evict, F.lit(False))
    tagged = df.withColumn("_match", match)
    extra = [Running("_keep_n", "count", F.when(~F.col("_match"), F.lit(1))),
             Running("_keep_sum", "sum", F.when(~F.col("_match"), F.col(value_col)))]
    r = _position_and_sums(tagged, keys, order_col, value_col, extra)
    if not after_firing:
        return r.where(F.col("_pos") % n == 0).select(
            *keys, (F.col("_pos") / n).cast("long").alias("firing_no"),
            F.col("_keep_n").alias("events"), F.col("_keep_sum").alias("val_sum"))
    # One group per firing: its last row, the n-th, holds the totals of the rows that stay.
    fires = F.col("_pos") % n == 0
    panes = r.groupBy(*keys, F.floor((F.col("_pos") - 1) / n + 1).cast("long").alias("firing_no")).agg(
        F.max(F.when(fires, F.col("_keep_n"))).alias("_n"), F.max(F.when(fires, F.col("_keep_sum"))).alias("_sum"),
        F.count_if("_match").alias("_m_n"), F.sum(F.when(F.col("_match"), F.col(value_col))).alias("_m_sum"))
    total = F.coalesce(F.col("_sum") + F.col("_m_sum"), "_sum", "_m_sum")
    return panes.where("_n IS NOT NULL").select(
        *keys, "firing_no", (F.col("_n") + F.col("_m_n")).alias("events"), total.alias("val_sum"))


#: A key's rising values are cut into stretches this many thresholds wide, each solved by itself.
STRETCH = 1000


def _runs(frames: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int]]]]:
    """Sorted ``frames`` put together so that none ends within a run of rows that are equal in
    ``columns``, each with the first and last place of its runs."""
    held, last = [], None

    def whole(parts: list[pd.DataFrame]):
        rows = pd.concat(parts, ignore_index=True)
        ids = pd.util.hash_pandas_object(rows[columns], index=False).to_numpy()
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(rows)]
        return rows, list(zip(cuts, cuts[1:]))

    for frame in frames:
        if frame.empty:
            continue
        ids = pd.util.hash_pandas_object(frame[columns], index=False).to_numpy()
        begins = np.flatnonzero(np.append(bool(held) and ids[0] != last, ids[1:] != ids[:-1]))
        if len(begins):
            yield whole([*held, frame.iloc[:begins[-1]]])
            held, frame = [], frame.iloc[begins[-1]:]
        held.append(frame)
        last = ids[-1]
    if held:
        yield whole(held)


def _next_firings(values: np.ndarray, threshold: float) -> np.ndarray:
    """For each of the rising ``values``, the place of the first that exceeds it by more than
    ``threshold`` (their number where none does)."""
    slack = 1e-9 * (1.0 + np.abs(values) + threshold)
    after = np.searchsorted(values, values + threshold - slack)
    while True:
        at = np.flatnonzero(after < len(values))
        at = at[~(values[after[at]] - values[at] > threshold)]
        if not len(at):
            return after
        after[at] += 1


def _solve(keys: list[str], value_col: str, threshold: float):
    """Each stretch for every value that may fire first in it: the last one to fire (``end``) and
    how many do.  Neighbours with the same outcome share a row, under the ``highest`` of them."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, runs in _runs(frames, [*keys, "_stretch"]):
            everything, found = rows[value_col].to_numpy(dtype="float64"), []
            for start, stop in runs:
                values = everything[start:stop]
                after = _next_firings(values, threshold)
                entries = min(int(after[0]) + 1, len(values))  # what fired before lies below the stretch
                end = np.where(after < len(values), after, np.arange(len(values)))
                fired = (after < len(values)).astype("int64")
                while (end[end] != end).any():
                    fired, end = fired + fired[end], end[end]
                end, fired = end[:entries], fired[:entries]
                last = np.flatnonzero(np.append((end[1:] != end[:-1]) | (fired[1:] != fired[:-1]), True))
                found.append((np.full(len(last), start), values[last], values[end[last]], fired[last] + 1))
            at, highest, end, fired = map(np.concatenate, zip(*found))
            yield rows[[*keys, "_stretch"]].iloc[at].assign(highest=highest, end=end, fired=fired)
    return run


def _link(keys: list[str], threshold: float):
    """From stretch to stretch of each key: the ``anchor`` and the firings that each starts with.
    Stretches in which nothing fires are left out; the first has no anchor."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, runs in _runs(frames, keys):
            columns, at, starts = [rows[c].to_numpy() for c in ("_stretch", "highest", "end", "fired")], [], []
            for start, stop in runs:
                anchor, fired, done = None, -1, None
                for i, (stretch, highest, end, n) in enumerate(zip(*[c[start:stop].tolist() for c in columns]), start):
                    if stretch != done and (anchor is None or highest - anchor > threshold):
                        at.append(i)
                        starts.append((np.nan if anchor is None else anchor, max(fired, 0)))
                        anchor, fired, done = end, fired + n, stretch
            anchors, before = zip(*starts)
            yield rows[[*keys, "_stretch"]].iloc[at].assign(anchor=anchors, before=before)
    return run


def _fire(keys: list[str], order_col: str, value_col: str, threshold: float):
    """The firing rows of every stretch, given what it starts with."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, runs in _runs(frames, [*keys, "_stretch"]):
            everything, anchors, before = (rows[c].to_numpy() for c in (value_col, "anchor", "before"))
            fires, numbers = [], []
            for start, stop in runs:
                values, anchor, number = everything[start:stop].astype("float64"), anchors[start], before[start]
                after = _next_firings(values, threshold).tolist()
                i = after[0] if np.isnan(anchor) else int(np.argmax(values - anchor > threshold))
                while i < len(values):
                    number += 1
                    fires.append(start + i)
                    numbers.append(number)
                    i = after[i]
            yield rows[[*keys, order_col]].iloc[fires].assign(firing_no=np.array(numbers, "int64"))[[*keys, "firing_no", order_col]]
    return run


def delta_firings(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                  threshold: float, cuts: list[float] | None = None) -> DataFrame:
    """``keys, firing_no, order`` of the rows where ``value - anchor > threshold``.

    The key's first row is the anchor and never fires; a firing row becomes the anchor.
    For ``threshold >= 0`` a firing row always exceeds every earlier value of its key, so only
    strict new running maxima -- found by a distributed prefix scan -- can fire.  A key's
    maxima are cut by value into stretches of ``STRETCH`` thresholds.  Tasks solve the
    stretches for every row that may fire first in them, a pass over these few outcomes links
    them into one chain, and the stretches then give their firing rows.  So a key that holds
    most rows is spread over many tasks.
    """
    if threshold < 0:
        raise ValueError("threshold must be >= 0")
    rows = df.where(F.col(value_col).isNotNull()).select(*keys, order_col, value_col)
    scanned = running(rows, keys, order_col,
                      [Running("_prev_max", "max", F.col(value_col), inclusive=False)], cuts=cuts)
    stretch = F.floor(F.col(value_col).cast("double") / (STRETCH * threshold or 1.0)).alias("_stretch")
    path = session.work_dir(df.sparkSession, "rising_values")
    (scanned.where(F.col("_prev_max").isNull() | (F.col(value_col) > F.col("_prev_max")))
     .select(*keys, stretch, order_col, value_col).write.parquet(path))
    rising = df.sparkSession.read.parquet(path)
    types = dict(rising.dtypes)
    typed = lambda *names: ", ".join(f"`{n}` {types[n]}" for n in names)
    by_stretch = lambda rows: rows.repartition(*keys, "_stretch").sortWithinPartitions(*keys, "_stretch", order_col)
    solved = by_stretch(rising).mapInPandas(
        _solve(keys, value_col, threshold), f"{typed(*keys, '_stretch')}, highest double, end double, fired bigint")
    starts = solved.repartition(*keys).sortWithinPartitions(*keys, "_stretch", "highest").mapInPandas(
        _link(keys, threshold), f"{typed(*keys, '_stretch')}, anchor double, before bigint")
    place = F.struct(*keys, "_stretch").alias("_place")  # never null itself, so null keys join too
    started = rising.withColumn("_place", place).join(starts.select(place, "anchor", "before"), "_place").drop("_place")
    return by_stretch(started).mapInPandas(
        _fire(keys, order_col, value_col, threshold), f"{typed(*keys)}, firing_no bigint, {typed(order_col)}")


def delta_trigger(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                  threshold: float, purge: bool = False) -> DataFrame:
    """``keys, firing_no, order, pane_rows, pane_sum`` for every delta firing.

    Without purge a pane is every row of the key up to the firing row; with purge it holds
    only the rows after the previous firing.
    """
    rows = df.where(F.col(value_col).isNotNull()).select(*keys, order_col, value_col)
    cuts = chunk_cuts(rows, order_col, DEFAULT_ROWS_PER_CHUNK)
    fires = delta_firings(rows, keys, order_col, value_col, threshold, cuts)
    if not purge:
        r = _position_and_sums(rows, keys, order_col, value_col, cuts=cuts)
        joined = r.join(fires, [*keys, order_col], "inner")
        return joined.select(*keys, "firing_no", order_col, F.col("_pos").alias("pane_rows"),
                             F.col("_sum").alias("pane_sum"))
    marked = rows.join(fires.withColumn("_fired", F.lit(1)), [*keys, order_col], "left")
    paned = running(marked, keys, order_col, [Running("_pane", "count", F.col("_fired"), inclusive=False)],
                    cuts=cuts)
    panes = (paned.groupBy(*keys, (F.col("_pane") + 1).alias("firing_no"))
             .agg(F.count(F.lit(1)).alias("pane_rows"), F.sum(value_col).alias("pane_sum")))
    return fires.join(panes, [*keys, "firing_no"], "inner").select(
        *keys, "firing_no", order_col, "pane_rows", "pane_sum")
