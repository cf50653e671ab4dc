"""Test each query against its reference SQL and on empty tables."""

import pytest

from roadtally.catalog import QUERIES
from roadtally.crosscheck import get_reference_sql
from tests.sql import assert_equals_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# One query for each merge type and each join that switches strategy on large inputs.
SIZE_DEPENDENT_QUERIES = [
    *[
        "count_and_print_job",
        "deduplicated_counts",
        "daily_name_counts",
        "surge_alerts",
        "sender_sessions",
    ],
    *[
        "known_make_counts",
        "latest_count_upsert",
        "count_job_strict",
        "sender_quality",
        "daily_leaderboard",
    ],
    *[
        "offset_gaps",
        "capped_catch_up",
        "resume_from_commits",
        "commit_rewinds",
        "delivery_audit",
        "nearest_make",
    ],
]


@pytest.fixture
def as_if_large(monkeypatch, settings):
    monkeypatch.setattr("roadtally.sources.replay.MAX_FILES_PER_CORE", 0)
    monkeypatch.setattr("roadtally.sinks.merged.CHEAP_REWRITE_BYTES", 0)
    monkeypatch.setattr("roadtally.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(spark, data_dir, name):
    assert_equals_sql(spark, QUERIES[name], data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
