"""Streams that close periods of event time and carry totals from one to the next.

* ``product_sales`` -- per product and hour, orders and revenue beside the totals since the start.
* ``status_reports`` -- at the end of every hour, every key seen so far, silent ones included.
* ``user_visits`` -- one user's rows of two streams in sessions that late rows may still join.

Spark's windows add up each period and drop its state once the watermark has passed it.  The
first two feed these sums, one row a key and hour, to a second stateful step that holds a few
numbers for each key; the reports' step also sets a timer for the next hour.  ``start`` runs
any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

HOUR_MS = 3_600_000
SALES_SCHEMA = ("product string, hour_start timestamp, orders bigint, revenue double, total_orders bigint, "
                "total_revenue double")
REPORTS_SCHEMA = ("report_ts timestamp, ev_key string, hour_events bigint, total_events bigint, last_seen timestamp, "
                  "last_val double")


class _SalesTotals(StatefulProcessor):
    """Totals of one product over its closed hours."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", "orders bigint, revenue double")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        hours = pd.concat(rows).sort_values("hour_start")
        orders, revenue = self.totals.get() if self.totals.exists() else (0, 0.0)
        hours["total_orders"] = orders + hours["orders"].cumsum()
        hours["total_revenue"] = revenue + hours["revenue"].cumsum()
        self.totals.update((int(hours["total_orders"].iloc[-1]), float(hours["total_revenue"].iloc[-1])))
        yield hours[["product", "hour_start", "orders", "revenue", "total_orders", "total_revenue"]]

    def close(self) -> None:
        pass


def product_sales(orders: DataFrame, delay: str = "3 seconds") -> DataFrame:
    """Orders and revenue of every product and hour, with the product's totals up to that hour.

    ``orders`` has ``order_id``, ``item`` (``product``, ``price``, ``num``) and ``ev_ms``; rows
    may come up to ``delay`` out of order.  Copies with the same id and time count once.  An
    hour appears once event time has passed it; hours without an order give no row.
    """
    timed = orders.withColumn("_at", F.timestamp_millis("ev_ms")).withWatermark("_at", delay)
    price = F.coalesce(F.col("item.price") * F.col("item.num"), F.lit(0.0))
    hours = (timed.dropDuplicates(["order_id", "_at"])
             .groupBy(F.col("item.product").alias("product"), F.window("_at", "1 hour").alias("hour"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum(price).alias("revenue")))
    closed = hours.select("product", F.col("hour.start").alias("hour_start"), F.window_time("hour").alias("_at"), "orders", "revenue")
    return closed.groupBy("product").transformWithStateInPandas(_SalesTotals(), SALES_SCHEMA, "Append", "None")


class _StatusReports(StatefulProcessor):
    """The latest status of one key, reported for every hour once it is over."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.status = handle.getValueState("status", "reported bigint, total bigint, last_seen timestamp, last_val double")

    def _silent(self, key, status: tuple, upto: int) -> Iterator[tuple]:
        """Reports without events for the hours after the last reported one, up to ``upto``."""
        reported, total, last_seen, last_val = status
        return ((hour, key[0], 0, total, last_seen, last_val) for hour in range(reported + HOUR_MS, upto + 1, HOUR_MS))

    def _frame(self, reports: list[tuple]) -> pd.DataFrame:
        hours, keys, events, totals, last_seen, last_vals = zip(*reports)
        return pd.DataFrame({
            "report_ts": np.array(hours, "datetime64[ms]").astype("datetime64[ns]"), "ev_key": keys, "hour_events": events,
            "total_events": totals, "last_seen": last_seen, "last_val": np.array(last_vals, float)})

    def _wait(self, reported: int) -> None:
        self.handle.registerTimer(reported + HOUR_MS)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        status, reports = self.status.get() if self.status.exists() else None, []
        if status is not None:
            self.handle.deleteTimer(status[0] + HOUR_MS)
        hours = (hour for frame in rows for hour in frame.itertuples(index=False))
        for hour in sorted(hours, key=attrgetter("end_ms")):
            if status is not None:
                reports += self._silent(key, status, hour.end_ms - HOUR_MS)
                total, last_val = status[1], status[3]
            else:
                total, last_val = 0, None
            last_val = last_val if pd.isna(hour.last_val) else hour.last_val
            status = (hour.end_ms, total + hour.events, hour.last_seen, last_val)
            reports.append((hour.end_ms, key[0], hour.events, *status[1:]))
        # Silent hours that are over already join this frame; a timer would add one for them.
        reports += self._silent(key, status, self._over(timerValues))
        self.status.update((reports[-1][0], *status[1:]))
        self._wait(reports[-1][0])
        yield self._frame(reports)

    def _over(self, timerValues) -> int:
        """The end of the last hour that event time has passed."""
        return timerValues.getCurrentWatermarkInMs() // HOUR_MS * HOUR_MS

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        status, due = self.status.get(), expiredTimerInfo.getExpiryTimeInMs()
        if status[0] >= due:
            return  # reported along with later rows
        reports = list(self._silent(key, status, max(due, self._over(timerValues))))
        self.status.update((reports[-1][0], *status[1:]))
        self._wait(reports[-1][0])
        yield self._frame(reports)

    def close(self) -> None:
        pass


def status_reports(events: DataFrame, delay: str = "1 second") -> DataFrame:
    """Every key's status at the end of every hour since it was first seen.

    ``events`` has ``ev_key``, ``seq``, ``val`` and ``ingest_ts``, the record time, by which
    rows arrive in order within ``delay``.  A report holds the key's events in that hour, all
    events so far, the time of its latest one and the latest value that isn't null.  Read the
    output with :func:`busy_hours`, which leaves out hours in which no key had an event.
    """
    order = F.struct("ingest_ts", "seq")
    hours = (events.withWatermark("ingest_ts", delay).groupBy("ev_key", F.window("ingest_ts", "1 hour").alias("hour"))
             .agg(F.count(F.lit(1)).alias("events"), F.max("ingest_ts").alias("last_seen"),
                  F.max_by("val", F.when(F.col("val").isNotNull(), order)).alias("last_val")))
    closed = hours.select("ev_key", F.unix_millis("hour.end").alias("end_ms"), F.window_time("hour").alias("_at"),
                          "events", "last_seen", "last_val")
    return closed.groupBy("ev_key").transformWithStateInPandas(_StatusReports(), REPORTS_SCHEMA, "Append", "EventTime")


def busy_hours(reports: DataFrame) -> DataFrame:
    """Reports of those hours in which any key had an event."""
    return reports.join(reports.where("hour_events > 0").select("report_ts").distinct(), "report_ts", "left_semi")


def user_visits(logins: DataFrame, orders: DataFrame, gap_ms: int = 2000, delay: str = "3 seconds") -> DataFrame:
    """Visits: a user's logins and orders with pauses of at most ``gap_ms`` between them.

    ``logins`` has ``login_id``, ``user_id`` and ``login_ms``; ``orders`` has ``order_id``,
    ``user_id``, ``item`` and ``ev_ms``.  Both may come up to ``delay`` out of order: a late
    row that closes a gap joins the visits on its two sides.  Copies with the same id count
    once; rows without a user are left out.  A visit appears once it has closed.
    """
    price = F.coalesce(F.col("item.price") * F.col("item.num"), F.lit(0.0))
    none = F.lit(None)
    sides = [logins.select("user_id", F.timestamp_millis("login_ms").alias("at"), F.col("login_id").cast("long").alias("login_id"),
                           none.cast("long").alias("order_id"), F.lit(0.0).alias("price")),
             orders.select("user_id", F.timestamp_millis("ev_ms").alias("at"), none.cast("long").alias("login_id"),
                           F.col("order_id").cast("long").alias("order_id"), price.alias("price"))]
    rows = sides[0].withWatermark("at", delay).unionAll(sides[1].withWatermark("at", delay)).where("user_id IS NOT NULL")
    ids = lambda c: F.sort_array(F.collect_set(c)).alias(f"{c}s")
    spent = F.collect_set(F.when(F.col("order_id").isNotNull(), F.struct("order_id", "price"))).alias("spent")
    visits = (rows.groupBy("user_id", F.session_window("at", f"{gap_ms} milliseconds").alias("visit"))
              .agg(F.min("at").alias("visit_start"), F.max("at").alias("visit_end"), ids("login_id"), ids("order_id"), spent))
    spend = F.aggregate(F.sort_array("spent"), F.lit(0.0), lambda total, order: total + order["price"])
    return visits.select("user_id", "visit_start", "visit_end", "login_ids", "order_ids", spend.alias("spend"))


def start(result: DataFrame, path: str, checkpoint: str, every: str | None = None):
    """Start adding what is new in ``result`` to the Parquet table at ``path``, each row once.

    With ``every`` (such as "10 seconds") the query stays up and looks for input at that
    interval; else it ends when all input has been read.  A later run continues from
    ``checkpoint``.  State is kept in RocksDB, which stateful processors need.
    """
    spark: SparkSession = result.sparkSession
    name, stores = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state"
    before = spark.conf.get(name)
    spark.conf.set(name, f"{stores}.RocksDBStateStoreProvider")
    try:
        writer = result.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        return writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start()
    finally:
        spark.conf.set(name, before)
