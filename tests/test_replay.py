"""Test replaying stored tables as streaming sources."""

import math
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.sources.replay import MAX_FILES_PER_CORE, files_per_batch, replay
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import shared_root
from roadtally.streaming.job import StreamJob
from tests.made_up import make_sightings, write_tables


@settings(database=None)
@given(
    files=st.integers(1, 10_000), batches=st.integers(1, 9), cores=st.integers(1, 64)
)
def test_files_per_batch_respects_min_batch_count_and_max_batch_size(
    files, batches, cores
):
    limit = files_per_batch(files, batches, cores)
    assert math.ceil(files / limit) >= min(batches, files)
    assert limit <= MAX_FILES_PER_CORE * cores


@pytest.mark.parametrize(
    ("files", "batches", "is_copied"), [(1, 1, False), (1, 3, True), (4, 3, False)]
)
def test_replay_emits_each_row_exactly_once(
    spark, tmp_path, folder, files, batches, is_copied
):
    data_dir = write_tables(
        tmp_path / "data", files, car_messages=make_sightings("ABCDEFGHIJ")
    )
    collected_batches = []

    def list_slice_dirs():
        return list(Path(shared_root(spark)).glob("slices-*"))

    with replay(spark, CAR_MESSAGES, data_dir, ["msg_offset"], batches) as stream:
        StreamJob.per_batch(
            stream,
            lambda batch_df, _: collected_batches.append(batch_df.collect()),
            folder,
        ).drain()
        assert bool(list_slice_dirs()) == is_copied

    assert not list_slice_dirs()
    assert len(collected_batches) >= batches
    assert sorted(offset for batch in collected_batches for (offset,) in batch) == list(
        range(10)
    )
