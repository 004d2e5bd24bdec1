"""Streams that follow each key in arrival order or in bursts, with their state in Spark's
state store.

* ``count_trigger_panes`` -- a key's every n-th arrival reports the rows its window still holds.
* ``login_monitor`` -- per login, the user's count so far, whether the address changed, and the
  addresses used so far.
* ``window_counts`` -- events per key and sliding window, emitted once the watermark passes it.
* ``word_sessions`` -- bursts of use of every word, emitted once they have closed.

The first two expect later micro-batches to hold later rows; within one they sort by the order
column.  The others drop the state of what they have emitted.  ``append`` starts any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowtable.functions.text import ascii_tokens, fold_case
from flowtable.streaming.windows import with_event_time

PANES_SCHEMA = "ev_key string, firing_no bigint, seq bigint, arrivals bigint, kept bigint, val_sum double"
LOGINS_SCHEMA = ("login_id bigint, user_id string, name string, login_count bigint, status string, "
                 "addresses array<string>")


def count_trigger_panes(events: DataFrame, evict: Column, n: int = 5) -> DataFrame:
    """Per ``ev_key``, one row at every ``n``-th arrival: rows kept and the sum of their values.

    ``events`` has ``ev_key``, ``seq`` (the order of arrival) and ``val``.  Rows for which
    ``evict`` is true count as arrivals but leave the window for good before it is reported.
    """
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrivals, kept, valued, total = state.get if state.exists else (0, 0, 0, 0.0)
        rows = pd.concat(frames).sort_values("seq")
        kepts = kept + rows["kept"].to_numpy().cumsum()
        valueds = valued + rows["valued"].to_numpy().cumsum()
        totals = total + rows["val"].to_numpy().cumsum()
        fired = np.arange(n - 1 - arrivals % n, len(rows), n)
        state.update((arrivals + len(rows), int(kepts[-1]), int(valueds[-1]), float(totals[-1])))
        if len(fired):
            counts = arrivals + fired + 1
            yield pd.DataFrame({
                "ev_key": key[0], "firing_no": counts // n, "seq": rows["seq"].to_numpy()[fired], "arrivals": counts,
                "kept": kepts[fired], "val_sum": pd.Series(totals[fired]).where(valueds[fired] > 0)})

    stays = ~F.coalesce(evict, F.lit(False))
    valued = stays & F.col("val").isNotNull()
    rows = events.select("ev_key", "seq", stays.cast("long").alias("kept"), valued.cast("long").alias("valued"),
                         F.when(valued, F.col("val")).otherwise(0.0).alias("val"))
    return rows.groupBy("ev_key").applyInPandasWithState(
        run, PANES_SCHEMA, "arrivals bigint, kept bigint, valued bigint, total double", "append", GroupStateTimeout.NoTimeout)


def _watch_logins(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Most users have a few logins in a micro-batch, for which plain lists take a third of the
    time that pandas needs to join, sort and filter its tables."""
    count, last_id, last, used = state.get if state.exists else (0, None, None, [])
    used = list(used)
    rows = (row for frame in frames for row in zip(*(frame[c].tolist() for c in ("login_id", "address", "folded"))))
    ids, status, addresses = [], [], []
    for login_id, address, folded in sorted(rows, key=itemgetter(0)):
        if last_id is not None and login_id <= last_id:
            continue  # a copy
        status.append("ok" if last_id is None or folded == last else "error")
        last_id, last = login_id, folded
        if address is not None and used[:1] != [address]:
            used = [address] + [a for a in used if a != address]
        ids.append(login_id)
        addresses.append(used)
    if not ids:
        return
    state.update((count + len(ids), last_id, last, used))
    yield pd.DataFrame({
        "login_id": ids, "user_id": key[0], "name": key[1],
        "login_count": range(count + 1, count + len(ids) + 1), "status": status, "addresses": addresses})


def login_monitor(logins: DataFrame) -> DataFrame:
    """Every login once, with its user's login count, address check and addresses so far.

    A login is ``error`` when its address differs from the one before, letter case aside.
    Copies of a login (equal ``login_id``) count once; ``addresses`` lists the latest used first.
    """
    rows = logins.select("login_id", "user_id", "name", "address", fold_case(F.col("address")).alias("folded"))
    return rows.groupBy("user_id", "name").applyInPandasWithState(
        _watch_logins, LOGINS_SCHEMA, "login_count bigint, last_id bigint, folded string, addresses array<string>",
        "append", GroupStateTimeout.NoTimeout)


def window_counts(events: DataFrame, keys: list[str], ms_col: str, size_ms: int, slide_ms: int, delay: str) -> DataFrame:
    """Events per key and sliding window; rows further than ``delay`` behind may be dropped."""
    timed = with_event_time(events.where(F.col(ms_col).isNotNull()), ms_col, delay)
    window = F.window("_event_ts", f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    return timed.groupBy(*keys, window.alias("w")).agg(F.count(F.lit(1)).alias("events")).select(
        *keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")


def word_sessions(records: DataFrame, gap_ms: int = 5000, delay: str = "5 seconds") -> DataFrame:
    """Sessions of every word in ``payload``: a new one starts more than ``gap_ms`` after the
    word's last use at ``log_ts``, and each ends ``gap_ms`` after its own last use."""
    words = records.withWatermark("log_ts", delay).select("log_ts", F.explode(ascii_tokens(F.col("payload"))).alias("word"))
    session = F.session_window("log_ts", f"{gap_ms} milliseconds")
    return words.groupBy("word", session.alias("s")).agg(F.count(F.lit(1)).alias("count")).select(
        "word", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "count")


def append(result: DataFrame, path: str, checkpoint: str):
    """Start a run that adds what is new in ``result`` to the Parquet table at ``path``, each
    row once, and ends when all input has been read; a later run continues from ``checkpoint``."""
    return (result.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
