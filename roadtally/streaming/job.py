"""Streaming job lifecycle: start, await termination and stop."""

import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack, nullcontext
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadtally.config import BATCH_SECONDS
from roadtally.session import temporary_settings
from roadtally.sinks.tables import Listings, LostProgressError, as_only_writer
from roadtally.storage import cached, find_paths, make_folder, temporary_steps

BatchHandler = Callable[[DataFrame, int], None]

# Default settings for batch handlers. A stream runs in a cloned session, so the caller's session is unaffected.
BATCH_SETTINGS = {
    # Spark disables AQE for stateful streams, even though the per-batch queries are stateless.
    "spark.sql.adaptive.enabled": "true",
    # Let each task write a table's few partition folders concurrently instead of sorting rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Unlike the default INT96, this type has statistics that let later scans skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Coalesce small cached results instead of keeping the full number of shuffle partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_POLL_SECONDS = 0.02
# A trigger fires at startup and then at every multiple of its interval, so this one effectively fires once.
_IDLE_TRIGGER_INTERVAL = "100000 days"


class StreamJob:
    """A restartable streaming query.

    Each run resumes from the checkpoint under ``folder``. As a context manager, the job starts on
    entry and stops gracefully on exit.

    A job that has lost its checkpoint refuses to start. Its batch IDs would restart at 0, and its
    tables would treat the new batches as already written.
    """

    def __init__(self, spark: SparkSession, writer: DataStreamWriter, folder: str):
        self._spark, self._folder = spark, folder
        self._listings: Listings = {}
        self._writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
        self._query: StreamingQuery | None = None
        self._grace_sec: float = BATCH_SECONDS
        self._is_live = False

    @classmethod
    def per_batch(
        cls,
        stream: DataFrame,
        handler: BatchHandler,
        folder: str,
        *,
        reads_once: bool = False,
        mode: str = "append",
    ) -> Self:
        """Create a job that calls ``handler(batch_df, batch_id)`` per batch. The last batch is retried after a crash.

        Unless ``reads_once`` is set, live batches are cached so they are fetched from the broker only once.
        Large replay batches are not cached, because rereading their files is cheaper.
        Tables materialized by ``handler`` are deleted when it returns.
        """
        settings = {
            key: stream.sparkSession.conf.get(key, default)
            for key, default in BATCH_SETTINGS.items()
        }

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            cache_context = (
                cached(batch_df) if job._is_live and not reads_once else nullcontext()
            )
            settings_context = temporary_settings(batch_df.sparkSession, settings)
            with settings_context, cache_context, temporary_steps(), as_only_writer(
                job._listings
            ):
                handler(batch_df, batch_id)

        job = cls(
            stream.sparkSession,
            stream.writeStream.outputMode(mode).foreachBatch(run_batch),
            folder,
        )
        return job

    @property
    def is_running(self) -> bool:
        return self._query is not None and self._query.isActive

    @property
    def has_progressed(self) -> bool:
        """Whether the current or most recent run has completed at least one trigger."""
        return self._query is not None and self._last_trigger() is not None

    def start(self, interval_sec: float = BATCH_SECONDS) -> Self:
        """Start a live run in the background, triggering a batch every ``interval_sec`` seconds."""
        if interval_sec <= 0:
            raise ValueError(f"the batch interval must be positive, not {interval_sec}")
        self._launch(
            is_live=True, processingTime=f"{round(interval_sec * 1000)} milliseconds"
        )
        self._grace_sec = interval_sec
        return self

    def wait(self, timeout_sec: float | None = None) -> bool:
        """Block until termination or timeout, and return whether the job terminated. Query failures are raised."""
        if self._query is None:
            raise RuntimeError("the job has not been started")
        self._query.awaitTermination(timeout_sec)
        return not self._query.isActive

    def stop(self) -> None:
        """Wait up to one trigger interval for the running batch to finish, then stop.

        An interrupted batch is not committed and is retried on the next run.
        """
        if not self.is_running:
            return
        query = self._query
        deadline = time.monotonic() + self._grace_sec
        last_trigger = self._last_trigger()
        while query.status["isTriggerActive"] and self._last_trigger() == last_trigger:
            if time.monotonic() >= deadline or self.wait(_POLL_SECONDS):
                break
        query.stop()

    def run_one_batch(self) -> None:
        """Process the next batch, if any, then stop gracefully, leaving the remaining input unread."""
        query = self._launch(processingTime=_IDLE_TRIGGER_INTERVAL)
        try:
            while not query.status["message"].startswith("Waiting") and not self.wait(
                _POLL_SECONDS
            ):
                pass
        finally:
            self.stop()

    def drain(self) -> None:
        """Process all currently available input in batches, then stop."""
        query = self._launch(availableNow=True)
        try:
            self.wait()
        finally:
            query.stop()

    def __enter__(self) -> Self:
        return self if self.is_running else self.start()

    def __exit__(self, *_) -> None:
        self.stop()

    def _launch(self, is_live: bool = False, **trigger_options) -> StreamingQuery:
        if self.is_running:
            raise RuntimeError("the job is already running")
        run_markers = find_paths(self._spark, f"{self._folder}/query=*")
        if run_markers and not find_paths(
            self._spark, f"{self._folder}/checkpoint/metadata"
        ):
            raise LostProgressError(
                f"a job has run in {self._folder}, but its checkpoint is gone"
            )
        self._is_live, self._listings = is_live, {}
        self._query = self._writer.trigger(**trigger_options).start()
        make_folder(self._spark, f"{self._folder}/query={self._query.id}")
        return self._query

    def _last_trigger(self) -> str | None:
        progress = self._query.lastProgress
        return progress and progress["timestamp"]


def run_live(
    jobs: Sequence[StreamJob], interval_sec: float, until: Callable[[], bool]
) -> None:
    """Run jobs concurrently until the condition is met or one fails, then stop them all gracefully."""
    with ExitStack() as stack:
        for job in jobs:
            stack.enter_context(job.start(interval_sec))
        while not (any(job.wait(_POLL_SECONDS) for job in jobs) or until()):
            pass
