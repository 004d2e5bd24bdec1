"""Extension points: user functions run by Spark over partitions, keys and windows.

Built-in column expressions are always preferred; these helpers are for logic that needs
Python.  All of them exchange Arrow batches with the JVM (``mapInPandas`` /
``applyInPandas``), never one row at a time.

* ``map_rows``        -- a function with a one-time setup per task, applied to every row.
* ``flat_map_rows``   -- a function turning each row into any number of rows.
* ``aggregate_by_key``-- a mergeable accumulator (create, add, merge, result): partial
  accumulators are built per input partition (map-side combine), shuffled by key and merged,
  so a hot key reaches the merge step as at most one small state per input partition.
* ``apply_per_window``-- a function over all rows of each key and time window.
* ``step_by_key``     -- a step function with per-key state over rows in order (the batch
  form of a stateful stream processor; see ``flowtable.streaming.extensions``).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flowtable.operators.windows import assign_windows


def _plain(value):
    """NumPy scalars as Python values (None for missing), so keys compare and print simply."""
    if value is None or (isinstance(value, float) and np.isnan(value)):
        return None
    return value.item() if isinstance(value, np.generic) else value


def apply_by_runs(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  fn: Callable[[tuple, pd.DataFrame], pd.DataFrame | None], schema: StructType | str,
                  flush_rows: int = 50_000) -> DataFrame:
    """Call ``fn(key, rows)`` once per group, like ``groupBy().applyInPandas``.

    Rows are hash-partitioned by the group columns and sorted by (group, order) within
    partitions; one ``mapInPandas`` pass walks the runs of equal keys, joining a group's
    pieces across Arrow batches.  ``fn`` returns a DataFrame, or rows as tuples (cheaper
    for one row per group); outputs are emitted in large batches, so the cost per group is
    one Python call rather than one Arrow round trip.
    """
    names = StructType.fromDDL(schema).names if isinstance(schema, str) else schema.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_key, pieces, outputs, pending = None, [], [], 0
        tuples: list[tuple] = []

        def finish():
            nonlocal pending
            if pieces:
                out = fn(cur_key, pd.concat(pieces, ignore_index=True) if len(pieces) > 1 else pieces[0])
                if out is None:
                    return
                if isinstance(out, pd.DataFrame):
                    if len(out):
                        outputs.append(out)
                        pending += len(out)
                elif isinstance(out, tuple):
                    tuples.append(out)
                    pending += 1
                else:
                    rows = list(out)
                    tuples.extend(rows)
                    pending += len(rows)

        def flush():
            if tuples:
                outputs.append(pd.DataFrame.from_records(tuples, columns=names))
                tuples.clear()
            return pd.concat(outputs, ignore_index=True) if len(outputs) > 1 else outputs[0]

        for batch in batches:
            if batch.empty:
                continue
            hashes = pd.util.hash_pandas_object(batch[group_cols], index=False).to_numpy()
            starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            ends = np.r_[starts[1:], len(batch)]
            key_arrays = [batch[c].to_numpy() for c in group_cols]
            for s, e in zip(starts, ends):
                key = tuple(_plain(arr[s]) for arr in key_arrays)
                if pieces and key == cur_key:
                    pieces.append(batch.iloc[s:e])
                    continue
                finish()
                cur_key, pieces = key, [batch.iloc[s:e]]
                if pending >= flush_rows:
                    yield flush()
                    outputs.clear()
                    pending = 0
        finish()
        if outputs or tuples:
            yield flush()

    ordered = df.repartition(*group_cols).sortWithinPartitions(*group_cols, *order_cols)
    return ordered.mapInPandas(run, schema)


def map_rows(df: DataFrame, fn: Callable[[Any, pd.DataFrame], pd.DataFrame], schema: StructType | str,
             setup: Callable[[], Any] | None = None) -> DataFrame:
    """Apply ``fn(context, batch)`` to every Arrow batch; ``setup()`` runs once per task and
    its result is passed as ``context``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = setup() if setup is not None else None
        for batch in batches:
            out = fn(context, batch)
            if out is not None and len(out):
                yield out

    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: StructType | str) -> DataFrame:
    """Turn each row (as a dict) into any number of output tuples."""
    names = StructType.fromDDL(schema).names if isinstance(schema, str) else schema.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [out for rec in batch.to_dict("records") for out in fn(rec)]
            if rows:
                yield pd.DataFrame.from_records(rows, columns=names)

    return df.mapInPandas(run, schema)


class Accumulator(Protocol):
    """A mergeable aggregate.  ``add_batch(acc, frame)`` may replace ``add`` for speed."""

    def create(self) -> Any: ...

    def add(self, acc: Any, row: dict) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, acc: Any) -> tuple: ...


def aggregate_by_key(df: DataFrame, keys: list[str], acc: Accumulator, result_schema: str) -> DataFrame:
    """``keys + result columns`` per key, computed with the user accumulator ``acc``."""
    key_schema = ", ".join(f"{k} {t}" for k, t in df.select(*keys).dtypes)
    partial_schema = f"{key_schema}, _state binary"

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for batch in batches:
            for key, group in batch.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                key = tuple(None if pd.isna(k) else k for k in key)
                state = states.get(key)
                if state is None:
                    state = acc.create()
                if hasattr(acc, "add_batch"):
                    state = acc.add_batch(state, group)
                else:
                    for row in group.to_dict("records"):
                        state = acc.add(state, row)
                states[key] = state
        if states:
            cols = {k: [key[i] for key in states] for i, k in enumerate(keys)}
            cols["_state"] = [pickle.dumps(s) for s in states.values()]
            yield pd.DataFrame(cols)

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        state = None
        for blob in group["_state"]:
            s = pickle.loads(blob)
            state = s if state is None else acc.merge(state, s)
        return (*key, *acc.result(state))

    staged = df.mapInPandas(partials, partial_schema)
    return apply_by_runs(staged, keys, [], merge, f"{key_schema}, {result_schema}")


def apply_per_window(df: DataFrame, keys: list[str], time_col: str, size_ms: int,
                     fn: Callable[[tuple, int, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn(key, window_start_ms, rows)`` over all rows of every key and window.

    ``rows`` also carries the window start as column ``_wstart``; ``fn`` may return a
    DataFrame or row tuples.
    """
    win = assign_windows(df, time_col, size_ms)

    def run(key: tuple, pdf: pd.DataFrame):
        return fn(tuple(key[:-1]), int(key[-1]), pdf)

    return apply_by_runs(win, [*keys, "_wstart"], [], run, schema)


def step_by_key(df: DataFrame, keys: list[str], order_col: str,
                step: Callable[[tuple, pd.DataFrame, Any], tuple[pd.DataFrame, Any]], schema: str) -> DataFrame:
    """Fold ``step(key, rows, state) -> (output, state)`` over each key's rows in
    ``order_col`` order, starting from ``state = None``.  The rows of a group keep the
    positions they had in their input batch (use ``.iloc``/arrays, not index labels)."""

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        out, _ = step(tuple(key), pdf, None)
        return out

    return apply_by_runs(df, keys, [order_col], run, schema)

