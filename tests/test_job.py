"""Tests for the streaming job lifecycle."""

import threading
import time
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from roadtally.streaming.job import BATCH_SETTINGS, StreamJob, run_live
from roadtally.streaming.progress import ProgressLogger
from tests.made_up import BatchFeed, make_sightings

TIMEOUT_SEC = 60


@pytest.fixture
def feed(spark, tmp_path):
    return BatchFeed(spark, tmp_path, make_sightings("AB"), make_sightings("C", 2))


def test_invalid_lifecycle_calls_raise(feed, folder):
    job = StreamJob.per_batch(feed.stream, lambda *_: None, folder)
    job.stop()
    with pytest.raises(RuntimeError, match="not been started"):
        job.wait()
    with pytest.raises(ValueError, match="must be positive"):
        job.start(interval_sec=0)
    with job, pytest.raises(RuntimeError, match="already running"):
        job.start()
    assert not job.is_running


def test_each_run_resumes_from_checkpoint(feed, folder):
    processed = []
    job = StreamJob.per_batch(
        feed.stream,
        lambda batch_df, batch_id: processed.append((batch_id, batch_df.count())),
        folder,
    )
    job.run_one_batch()
    assert processed == [(0, 2)]
    job.drain()
    job.run_one_batch()
    assert processed == [(0, 2), (1, 1)]


def test_graceful_stop_waits_for_running_batch(feed, folder):
    batch_started, completed = threading.Event(), []

    def process_slow_batch(batch_df, batch_id):
        batch_started.set()
        time.sleep(0.5)
        completed.append((batch_id, batch_df.count()))

    job = StreamJob.per_batch(feed.stream, process_slow_batch, folder)
    with job:
        assert batch_started.wait(TIMEOUT_SEC)
    assert completed[0] == (0, 2)
    job.drain()
    assert completed.count((0, 2)) == 1


def test_batch_exceeding_interval_is_cancelled_on_stop_and_retried(spark, feed, folder):
    batch_started, batch_ids = threading.Event(), []

    def run_until_cancelled(*_):
        batch_started.set()
        spark.range(10**15).selectExpr("max(xxhash64(id))").collect()

    with StreamJob.per_batch(feed.stream, run_until_cancelled, folder).start(
        interval_sec=1
    ) as job:
        assert batch_started.wait(TIMEOUT_SEC)
    assert not job.is_running
    StreamJob.per_batch(
        feed.stream, lambda _, batch_id: batch_ids.append(batch_id), folder
    ).drain()
    assert batch_ids == [0, 1]


def test_live_batch_is_cached(feed, folder):
    cached_flags, batch_done = [], threading.Event()

    def record_cache_status(batch_df, _):
        cached_flags.append(batch_df.is_cached)
        batch_done.set()

    with StreamJob.per_batch(feed.stream, record_cache_status, folder):
        assert batch_done.wait(TIMEOUT_SEC)
    assert all(cached_flags)


def test_batch_settings_do_not_leak_or_override_user_conf(
    spark, settings, feed, folder
):
    overridden_key = "spark.sql.maxConcurrentOutputFileWriters"
    other_keys = BATCH_SETTINGS.keys() - {overridden_key}
    batch_conf = {}

    def record_conf(batch_df, _):
        batch_conf.update(
            (key, batch_df.sparkSession.conf.get(key)) for key in BATCH_SETTINGS
        )

    settings({overridden_key: "7"})
    StreamJob.per_batch(feed.stream, record_conf, folder).drain()
    assert batch_conf == BATCH_SETTINGS | {overridden_key: "7"}
    assert all(spark.conf.get(key, None) is None for key in other_keys)


def test_live_job_failure_stops_other_jobs(feed, folder):
    def fail(*_):
        raise OSError("disk full")

    jobs = [
        StreamJob.per_batch(feed.stream, handler, f"{folder}/{n}")
        for n, handler in enumerate([print, fail])
    ]
    deadline = time.monotonic() + TIMEOUT_SEC
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_live(jobs, 30, until=lambda: time.monotonic() > deadline)
    assert not any(job.is_running for job in jobs)


def test_batch_exceeding_interval_logs_warning(caplog):
    caplog.set_level("INFO", "roadtally")
    for duration_ms in (30_000, 31_000):
        progress = Mock(id="j", batchId=4, numInputRows=9, batchDuration=duration_ms)
        ProgressLogger(interval_sec=30).onQueryProgress(Mock(progress=progress))
    assert [(record.levelname, record.message) for record in caplog.records] == [
        ("INFO", "job j, batch 4: 9 rows read in 30.0 s"),
        (
            "WARNING",
            "job j, batch 4: 9 rows read in 31.0 s, which is longer than the interval of 30 s",
        ),
    ]


def test_wait_propagates_batch_failure(feed, folder):
    def fail(*_):
        raise OSError("disk full")

    job = StreamJob.per_batch(feed.stream, fail, folder)
    with job, pytest.raises(StreamingQueryException, match="disk full"):
        job.wait(TIMEOUT_SEC)
