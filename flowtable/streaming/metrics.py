"""Named totals of a running stream, gathered micro-batch by micro-batch without a second pass."""

from __future__ import annotations

import threading
from collections import Counter

from pyspark.sql.streaming import StreamingQueryListener


class BatchMetrics(StreamingQueryListener):
    """Adds up what ``observe(metric, ...)`` measures in each micro-batch of a named query.

    A micro-batch that is repeated after a failure counts once.  The totals go on when the
    query is restarted under the same name.  Register with ``spark.streams.addListener``.
    """

    def __init__(self, query_name: str, metric: str):
        self.query_name, self.metric = query_name, metric
        self.batches = 0
        self._finished: Counter = Counter()
        self._latest: tuple[int, dict] = (-1, {})
        self._runs: set = set()
        self._idle = threading.Condition()

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            with self._idle:
                self._runs.add(event.runId)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        row = progress.observedMetrics.get(self.metric) if progress.name == self.query_name else None
        if row is not None:
            self.add(progress.batchId, row.asDict())

    def add(self, batch: int, metrics: dict) -> None:
        """Count a micro-batch; only the latest one can be measured again."""
        with self._idle:
            if batch > self._latest[0]:
                self._finished.update(self._latest[1])
                self.batches += 1
            self._latest = (batch, {name: value or 0 for name, value in metrics.items()})

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._idle:
            self._runs.discard(event.runId)
            self._idle.notify_all()

    def totals(self) -> dict[str, int]:
        """Sums over all micro-batches reported so far."""
        with self._idle:
            return dict(self._finished + Counter(self._latest[1]))

    def wait(self, seconds: float = 60) -> None:
        """Wait until all that stopped queries have reported has arrived."""
        with self._idle:
            if not self._idle.wait_for(lambda: not self._runs, seconds):
                raise TimeoutError(f"query {self.query_name} is still running or hasn't reported its end")
