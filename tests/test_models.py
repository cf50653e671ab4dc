"""Tests for name variant grouping, forecasting, sender segmentation and anomaly scoring."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from roadtally.plans.models.anomalies import score_hours, traffic_anomalies
from roadtally.plans.models.forecast import (
    backtest_forecast,
    hourly_name_forecast,
    sum_squared_errors,
)
from roadtally.plans.models.segments import (
    build_name_profiles,
    segment,
    sender_segments,
)
from roadtally.plans.names.variants import name_variant_groups
from tests import plain
from tests.made_up import time_at, create_df, message, make_sightings


def test_name_variant_groups_match_brute_force(spark, data_dir):
    def are_variants(left, right):
        a, b = plain.fold(left), plain.fold(right)
        is_candidate = (
            5 <= len(a) <= 40
            and 5 <= len(b) <= 40
            and (a[:2] == b[:2] or a[-2:] == b[-2:])
        )
        return a == b or (is_candidate and plain.edit_distance(a, b) == 1)

    counts = plain.name_counts(data_dir)
    groups = plain.connected_groups(
        counts,
        (pair for pair in itertools.combinations(counts, 2) if are_variants(*pair)),
    )
    expected = [
        (
            name,
            counts[name],
            min(group, key=lambda n: (-counts[n], n)),
            len(group),
            sum(map(counts.get, group)),
        )
        for group in groups
        for name in group
    ]
    assert plain.collect_sorted(name_variant_groups(spark, data_dir)) == sorted(
        expected
    )


def test_forecast_beats_hourly_mean_baseline_on_holdout_day(spark, larger_sample_dir):
    rows = plain.read_car_rows(larger_sample_dir)
    *training_days, holdout_day = sorted({row.day for row in rows})
    counts = Counter((row.name, row.day, row.msg_ts.hour) for row in rows)
    eligible_names = set.intersection(
        *({row.name for row in rows if row.day == day} for day in training_days)
    ) - {None}

    forecast = plain.records(hourly_name_forecast(spark, larger_sample_dir))

    assert sorted((f.name, f.hour_start.hour) for f in forecast) == sorted(
        itertools.product(eligible_names, range(24))
    )
    error = baseline_error = 0
    for f in forecast:
        assert (f.hour_start.date(), f.actual) == (
            holdout_day,
            counts[f.name, holdout_day, f.hour_start.hour],
        )
        assert 0 <= f.predicted < math.inf
        baseline = np.mean(
            [counts[f.name, day, f.hour_start.hour] for day in training_days]
        )
        error += (f.actual - f.predicted) ** 2
        baseline_error += (f.actual - baseline) ** 2
    assert error < 0.9 * baseline_error


def test_forecast_for_variable_nightly_volume_is_not_biased_towards_daytime(spark):
    constant = [
        make_sightings("F" * 5, time=time_at(hours=hour)) for hour in range(5 * 24)
    ]
    nightly = [
        make_sightings("N" * count, time=time_at(days=day, hours=2))
        for day, count in enumerate([5, 90, 10, 75, 50])
    ]
    [(_, error, baseline_error)] = plain.collect_sorted(
        sum_squared_errors(
            backtest_forecast(create_df(spark, [*itertools.chain(*constant, *nightly)]))
        )
    )
    assert error <= 1.1 * baseline_error


def test_forecast_reproduces_stable_daily_pattern_without_holdout_leakage(spark):
    training = [
        make_sightings("AA", time=time_at(days=d, hours=8))
        + make_sightings("B", time=time_at(days=d, hours=20))
        for d in range(3)
    ]
    holdout = make_sightings("A" * 12 + "C", time=time_at(days=3, hours=8))
    backtest_df = backtest_forecast(
        create_df(spark, [*itertools.chain(*training), *make_sightings("C"), *holdout])
    )
    assert plain.collect_sorted(
        backtest_df.filter("predicted > 0").drop("baseline")
    ) == [
        ("A", time_at(days=3, hours=8), 12, 2.0),
        ("B", time_at(days=3, hours=20), 0, 1.0),
    ]
    assert plain.collect_sorted(sum_squared_errors(backtest_df)) == [(48, 101.0, 101.0)]


@pytest.mark.parametrize(
    "rows",
    [
        make_sightings("A"),
        [message(0, None, time=time_at(days=-1)), *make_sightings("A", 1)],
    ],
)
def test_forecast_requires_name_on_every_training_day(spark, rows):
    assert backtest_forecast(create_df(spark, rows)).collect() == []


def test_segments_are_compact_converged_and_deterministic(spark, larger_sample_dir):
    rows = (
        row
        for row in plain.read_car_rows(larger_sample_dir)
        if None not in (row.name, row.sender)
    )
    by_sender = plain.group_by(rows, lambda row: row.sender)
    counts_by_sender = {
        sender: Counter(row.name for row in group)
        for sender, group in sorted(by_sender.items())
        if len(group) >= 20
    }
    names = sorted(set().union(*counts_by_sender.values()))
    profiles = np.array(
        [
            [counts[name] / counts.total() for name in names]
            for counts in counts_by_sender.values()
        ]
    )

    result = plain.collect_sorted(sender_segments(spark, larger_sample_dir))

    assert [row[:2] for row in result] == [
        (sender, counts.total()) for sender, counts in counts_by_sender.items()
    ]
    segments = np.array([row[2] for row in result])
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            np.linalg.norm(profiles - profiles[segments == n].mean(0), axis=1)
            for n in range(5)
        ]
    )
    assigned_distances = distances[segments, range(len(segments))]
    assert [row[3] for row in result] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(0) + 1e-12) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.9 * np.sum(
        (profiles - profiles.mean(0)) ** 2
    )
    assert [
        row[2]
        for row in plain.collect_sorted(sender_segments(spark, larger_sample_dir))
    ] == list(segments)


@pytest.mark.parametrize("mixes", [["A"], ["A", "A", "AB"], ["A", "A", "A", "B", "C"]])
def test_distinct_profiles_get_separate_segments_despite_hash_collisions(
    spark, monkeypatch, mixes
):
    monkeypatch.setattr("roadtally.plans.models.segments.HASHED_DIMENSIONS", 1)
    messages_df = create_df(
        spark,
        [
            row
            for sender, names in enumerate(mixes)
            for row in make_sightings(names, key=str(sender))
        ],
    )
    result = plain.records(
        segment(build_name_profiles(messages_df, min_named=1), segments=3)
    )
    assert len({row.segment for row in result}) == len(set(mixes))
    assert [row.distance for row in result] == [0] * len(mixes)


def test_flags_only_injected_anomalies_with_correct_cause(spark):
    rng, offsets = random.Random(8), itertools.count()
    anomalies = {
        ("post-0", 30): ["t,A"] * 250 + ["t,B"] * 150 + ["t,C"] * 100,
        ("post-1", 31): ["t,Stranger"] * 40,
        ("post-2", 32): ["t,A", "t,B", "broken", "broken"] * 10,
        ("post-3", 33): [],
    }
    rows = [
        message(next(offsets), line, key=sender, time=time_at(hours=hour))
        for sender, hour in itertools.product(
            [f"post-{n}" for n in range(6)], range(72)
        )
        for line in anomalies.get(
            (sender, hour),
            rng.choices(
                ["t,A", "t,B", "t,C", "broken"], [50, 30, 19, 1], k=rng.randint(32, 48)
            ),
        )
    ]
    rows += [rows[0]] * 500 + [message(next(offsets), "t,A", key="heard once")]
    flagged_df = score_hours(create_df(spark, rows)).filter("cause is not null")
    assert plain.collect_sorted(flagged_df.select("sender", "hour_start", "cause")) == [
        ("post-0", time_at(hours=30), "volume"),
        ("post-1", time_at(hours=31), "names"),
        ("post-2", time_at(hours=32), "errors"),
        ("post-3", time_at(hours=33), "volume"),
    ]


def test_day_without_messages_is_flagged_and_scoring_stops_at_end_of_data(spark):
    rows = [
        row
        for sender, hour in itertools.product(range(3), range(3 * 24 + 10))
        if sender or hour // 24 != 1
        for row in make_sightings(
            "A" * 30,
            30 * hour,
            key=f"post-{sender}",
            time=time_at(hours=hour),
            partition=sender,
        )
    ]
    scores = plain.records(
        score_hours(
            create_df(
                spark,
                rows
                + make_sightings("A", key="new", time=time_at(hours=81), partition=9),
            )
        )
    )
    flagged = sorted(
        (row.sender, row.hour_start, row.cause) for row in scores if row.cause
    )
    assert flagged == [
        ("post-0", time_at(hours=hour), "volume") for hour in range(24, 48)
    ]
    assert max(row.hour_start for row in scores) == time_at(hours=81)
    assert [row.mix_score for row in scores if row.sender == "new"] == [None]


def test_every_hour_since_sender_first_seen_has_finite_score(spark, data_dir):
    rows = plain.read_car_rows(data_dir)
    keyed_messages = {
        (r.topic, r.partition_id, r.msg_offset): r for r in rows if r.sender is not None
    }
    last_hour = max(row.msg_ts.timestamp() // 3600 for row in rows)
    scores = plain.records(traffic_anomalies(spark, data_dir))
    assert Counter(row.sender for row in scores) == {
        sender: last_hour - min(row.msg_ts.timestamp() // 3600 for row in group) + 1
        for sender, group in plain.group_by(
            keyed_messages.values(), lambda row: row.sender
        ).items()
    }
    assert sum(row.messages for row in scores) == len(keyed_messages)
    assert all(0 <= row.score < math.inf for row in scores)
    assert sum(row.cause is not None for row in scores) < 0.02 * len(scores)
