"""Per-batch progress logging, so that operators can see when a job falls behind."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

_TIMEOUT_SEC = 5

log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs each batch's size and duration, as a warning if it took longer than ``interval_sec``."""

    def __init__(self, interval_sec: float):
        self._interval_sec = interval_sec
        self._ends: dict[UUID, threading.Event] = {}

    def await_last_events(self) -> None:
        """Wait for each query's termination event. Events are asynchronous and can arrive after a query stops."""
        for terminated in list(self._ends.values()):
            terminated.wait(_TIMEOUT_SEC)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._ends[event.runId] = threading.Event()
        log.info("job %s is running", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        seconds = progress.batchDuration / 1000
        summary = f"job {progress.id}, batch {progress.batchId}: {progress.numInputRows} rows read in {seconds:.1f} s"
        if seconds > self._interval_sec:
            log.warning(
                "%s, which is longer than the interval of %s s",
                summary,
                self._interval_sec,
            )
        else:
            log.info("%s", summary)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("job %s has %s", event.id, "failed" if event.exception else "stopped")
        if event.runId in self._ends:
            self._ends[event.runId].set()


@contextmanager
def logging_progress(spark: SparkSession, interval_sec: float) -> Iterator[None]:
    """Log the progress of the session's streaming queries for the duration of a ``with`` block."""
    listener = ProgressLogger(interval_sec)
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.await_last_events()
        spark.streams.removeListener(listener)
