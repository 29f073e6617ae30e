"""Complete counts of what streaming queries processed.

A query keeps only its latest progress entries, so a long run's totals can't be taken
from them. A listener hears of every batch.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener


class ProgressTotals(StreamingQueryListener):
    """For each run of a query, its batches with input and their rows."""

    def __init__(self) -> None:
        self._batches: dict[str, int] = defaultdict(int)
        self._rows: dict[str, int] = defaultdict(int)
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if event.progress.numInputRows:
            self._batches[str(event.progress.runId)] += 1
            self._rows[str(event.progress.runId)] += event.progress.numInputRows

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def of(self, query: StreamingQuery, timeout_seconds: float = 60) -> tuple[int, int]:
        """(batches with input, input rows) of a stopped query. Events arrive a little
        later than the query stops, the one of its end last."""
        run = str(query.runId)
        if not self._ended[run].wait(timeout_seconds):
            raise TimeoutError(f"no end of query run {run} was reported within {timeout_seconds} s")
        return self._batches[run], self._rows[run]


@contextmanager
def progress_totals(spark: SparkSession) -> Iterator[ProgressTotals]:
    """Totals of all queries that are started within the block."""
    totals = ProgressTotals()
    spark.streams.addListener(totals)
    try:
        yield totals
    finally:
        spark.streams.removeListener(totals)
