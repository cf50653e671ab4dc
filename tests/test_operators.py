"""Test the distributed operators against brute-force reference implementations."""

import itertools
import random
import re
import statistics
from collections import Counter
from unittest.mock import MagicMock, Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    create_map,
    explode,
    expr,
    floor,
    lit,
    md5,
    spark_partition_id,
    struct,
)

from roadtally.operators import bounds, joins, medians
from roadtally.operators.components import connected_components
from roadtally.operators.costly import with_costly_column
from roadtally.operators.counts import count_or_quarantine
from roadtally.operators.offsets import (
    count_messages,
    find_offset_gaps,
    ranked_offsets,
    with_rank,
)
from roadtally.operators.ordered import with_preceding, with_range_block
from roadtally.operators.spelling import fuzzy_join, one_edit_links
from tests import plain
from tests.made_up import time_at, create_df, message

OFFSETS = sorted(
    {
        -65,
        -64,
        -1,
        0,
        63,
        64,
        2**18 - 1,
        2**18,
        2**62,
        *random.Random(1).sample(range(400), 330),
    }
)


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def words(alphabet, lengths):
    return [
        "".join(letters)
        for length in lengths
        for letters in itertools.product(alphabet, repeat=length)
    ]


@pytest.fixture(scope="module")
def messages(spark):
    return create_df(
        spark,
        [
            message(offset, None, partition=p)
            for offset in OFFSETS + OFFSETS[::3]
            for p in (0, 1)
        ],
    )


def test_count_messages_ignores_duplicates(messages):
    assert plain.collect_sorted(count_messages(messages, "topic")) == [
        ("cars", 2 * len(OFFSETS))
    ]


def test_counts_valid_rows_and_quarantines_invalid_rows_with_duplicate_counts(spark):
    df = table(
        spark,
        topic=["a", "a", "a", "a", "b", None],
        name=["X", "X", None, None, None, None],
        line=["1,X", "2,X", "bad", "bad", None, None],
    )
    counts_df = count_or_quarantine(
        df, col("name").isNotNull(), ["topic", "name"], ["topic", "line"]
    )
    assert plain.collect_sorted(
        counts_df.select("topic", "name", "total", "line", "copies")
    ) == [
        (None, None, None, None, 1),
        ("a", None, None, "bad", 2),
        ("a", "X", 2, None, None),
        ("b", None, None, None, 1),
    ]


def test_costly_column_is_not_inlined_into_filters(spark):
    df = with_costly_column(spark.range(9), "digest", md5(col("id").cast("string")))
    assert (
        plain.get_physical_plan(df.filter("digest between '1' and 'c'")).count("md5(")
        == 1
    )


def test_offset_ranks_are_consecutive_across_gaps(messages):
    expected = [
        ("cars", p, offset, rank) for p in (0, 1) for rank, offset in enumerate(OFFSETS)
    ]
    assert plain.collect_sorted(ranked_offsets(messages)) == expected


def test_with_rank_handles_missing_offsets(spark, messages):
    lookup_offsets = [-1000, 0, 63, 63, 64, 200, 5000, 2**18, 2**62 + 1]
    ranked_df = with_rank(
        create_df(spark, [message(offset, None) for offset in lookup_offsets]),
        "msg_offset",
        messages,
    )
    assert plain.collect_sorted(ranked_df.select("msg_offset", "rank")) == [
        (offset, sum(o < offset for o in OFFSETS)) for offset in lookup_offsets
    ]


def test_finds_offset_gaps_within_and_across_bitmap_words(messages):
    gaps = [
        (lower, upper)
        for lower, upper in itertools.pairwise(OFFSETS)
        if upper > lower + 1
    ]
    assert plain.collect_sorted(find_offset_gaps(messages)) == [
        ("cars", p, *gap) for p in (0, 1) for gap in gaps
    ]


@pytest.mark.parametrize(
    ("aggregate", "reduce", "descending", "block_size"),
    [
        (F.sum, sum, False, 7),
        (F.max, max, False, 1),
        (F.min, min, True, 10),
        (F.sum, sum, True, None),
    ],
)
def test_running_aggregates_span_block_boundaries(
    spark, settings, aggregate, reduce, descending, block_size
):
    rng = random.Random(2)
    keys = rng.choices(["hot", "hot", "cold", None], k=90)
    values = rng.choices([None, *range(-3, 4)], k=90)
    df = table(spark, step=range(90), key=keys, value=values)
    if block_size:
        df = df.withColumn("block", floor(col("step") / block_size))
    else:
        settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        df = with_range_block(df, "key", "step")
        assert df.filter("key = 'hot'").select("block").distinct().count() > 2

    result_df = with_preceding(
        df,
        "so_far",
        aggregate,
        "value",
        keys=["key"],
        order=["step"],
        block="block",
        descending=descending,
    )

    def compute_expected(step):
        preceding = range(step + 1, 90) if descending else range(step)
        non_null_values = [
            values[i]
            for i in preceding
            if keys[i] == keys[step] and values[i] is not None
        ]
        return reduce(non_null_values) if non_null_values else None

    assert plain.collect_sorted(result_df.select("step", "so_far")) == [
        (step, compute_expected(step)) for step in range(90)
    ]


@pytest.mark.parametrize("sort_limit", [medians.SORT_LIMIT, 2])
def test_lower_median_matches_median_low(spark, monkeypatch, sort_limit):
    monkeypatch.setattr(medians, "SORT_LIMIT", sort_limit)
    rng = random.Random(3)
    groups = {
        size: rng.choices([*range(-20, 20), 5, 5, 5, 10**15], k=size)
        for size in (1, 2, 3, 4, 50, 301)
    }
    groups |= {
        -1: [-(10**14) + rng.randrange(5000) for _ in range(400)],
        -2: [2**60 + n for n in range(99)],
    }
    pairs = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    df = table(
        spark, group=[group for group, _ in pairs], value=[value for _, value in pairs]
    )
    medians_df = medians.lower_median(df, "group", "value")
    assert dict(plain.collect_sorted(medians_df)) == {
        group: statistics.median_low(values) for group, values in groups.items()
    }


def test_size_estimate_includes_nested_strings(spark):
    df = spark.range(10)
    assert joins.estimate_size_bytes(df) == 10 * joins.BYTES_PER_FIELD
    assert (
        joins.estimate_size_bytes(df.select(struct(lit("x" * 1000)).alias("key")))
        > 10_000
    )
    assert (
        joins.estimate_size_bytes(
            df.select(array_repeat(lit("x" * 100), 50).alias("texts"))
        )
        > 50_000
    )
    with pytest.raises(TypeError, match="can't be measured"):
        joins.estimate_size_bytes(df.select(create_map("id", "id").alias("ids")))


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_range_join_matches_points_to_containing_intervals(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    times = [time_at(hours=hours) for hours in (0, 5, 6, 7, 30)]
    intervals = list(
        itertools.product(
            [None, time_at(days=-900), *times, time_at(days=900)], repeat=2
        )
    )
    joined_df = joins.range_join(
        table(spark, key=["a"] * 5 + ["b"], time=[*times, time_at()]),
        table(
            spark,
            key=["a"] * len(intervals),
            start=[s for s, _ in intervals],
            end=[e for _, e in intervals],
        ),
        ["key"],
        "time",
        "start",
        "end",
    )
    expected = [
        ("a", t, s, e)
        for t in times
        for s, e in intervals
        if (s is None or s <= t) and (e is None or t < e)
    ]
    assert Counter(plain.collect_sorted(joined_df)) == Counter(expected)
    assert ("BroadcastHashJoin" in plain.get_physical_plan(joined_df)) == bool(
        broadcast_limit
    )


def test_range_join_matches_extreme_timestamps_only_to_unbounded_intervals(spark):
    times = [time_at(days=-100_000), time_at(1), time_at(days=2_000_000)]
    intervals_df = table(
        spark,
        key=["a"] * 3,
        start=[None, time_at(0), time_at(2)],
        end=[time_at(0), time_at(2), None],
        span=[0, 1, 2],
    )
    joined_df = joins.range_join(
        table(spark, key=["a"] * 3, time=times),
        intervals_df,
        ["key"],
        "time",
        "start",
        "end",
    )
    assert plain.collect_sorted(joined_df.select("span", "time")) == list(
        enumerate(times)
    )


def test_connected_components_of_chain_star_and_small_graphs(spark):
    edges = [(f"c{i}", f"c{i + 1}") for i in range(150)] + [
        ("hub", f"s{i}") for i in range(50)
    ]
    edges += [("x", "y"), ("y", "x"), ("x", "x"), ("", "z")]
    components_df = connected_components(
        table(spark, left=[a for a, _ in edges], right=[b for _, b in edges])
    )
    groups = plain.group_by(plain.collect_sorted(components_df), lambda row: row[1])
    expected = plain.connected_groups(itertools.chain(*edges), edges)
    assert {frozenset(node for node, _ in rows) for rows in groups.values()} == expected
    assert all((label, label) in rows for label, rows in groups.items())


def test_one_edit_links_yield_same_components_as_all_pairs(spark):
    texts = random.Random(4).sample(words("ab🚗", range(1, 8)), 250)
    links = plain.collect_sorted(one_edit_links(table(spark, text=texts)))
    all_pairs = [
        pair
        for pair in itertools.combinations(texts, 2)
        if plain.edit_distance(*pair) == 1
    ]
    assert all(plain.edit_distance(*link) == 1 for link in links)
    assert plain.connected_groups(texts, links) == plain.connected_groups(
        texts, all_pairs
    )


def test_one_edit_link_count_is_linear_in_clique_size(spark):
    texts = [f"name{chr(0x4E00 + i)}" for i in range(500)]
    assert one_edit_links(table(spark, text=texts)).count() == 499


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_finds_all_matches_within_max_edits(spark, max_edits):
    rng = random.Random(5)
    texts = words("ab🚗", range(3)) + rng.sample(words("ab🚗", range(3, 8)), 300)
    entries = ["", "a", "🚗b", *rng.sample(words("ab🚗", range(3, 7)), 60)]
    joined_df = fuzzy_join(
        table(spark, text=texts),
        "text",
        table(spark, entry=entries),
        "entry",
        max_edits,
    )
    distances = {
        (text, entry, plain.edit_distance(text, entry))
        for text in texts
        for entry in entries
    }
    assert set(plain.collect_sorted(joined_df)) == {
        row for row in distances if row[2] <= max_edits
    }


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_lookup_matches_null_struct_fields_and_splits_skewed_key(
    spark, monkeypatch, settings, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(800, numPartitions=8).selectExpr(
        "if(id % 100 = 0, id, null) AS code", "'mine' AS _key", "0 AS Label"
    )
    lookup_df = spark.createDataFrame(
        [((None,), "hot"), ((100,), "rare")], "key struct<code: long>, label string"
    )
    joined_df = joins.look_up(df, struct("code"), lookup_df)
    assert plain.collect_sorted(joined_df.groupBy("_key", "label").count()) == [
        ("mine", None, 7),
        ("mine", "hot", 792),
        ("mine", "rare", 1),
    ]
    label_partitions = joined_df.select("label", spark_partition_id()).collect()
    assert (
        len(
            {partition_id for label, partition_id in label_partitions if label == "hot"}
        )
        > 2
    )


@pytest.mark.parametrize(("most", "passed"), [(3, 6), (2, 11), (1, 27)])
def test_pushdown_filter_merges_ranges_without_dropping_matches(
    spark, monkeypatch, most, passed
):
    monkeypatch.setattr(bounds, "MAX_RANGES", most)
    ranges_df = spark.createDataFrame(
        [("it's\\", 1, 2), ("it's\\", 8, None), ("", 4, 5)],
        "topic string, low long, high long",
    )
    df = spark.range(10).withColumn("topic", explode(lit(["it's\\", "", "other"])))
    predicate = bounds.build_pushdown_filter(
        ranges_df, "id", ["topic"], low="low", high="high", stretch=col("low") > 5
    )
    matched_rows = plain.collect_sorted(df.filter(predicate))
    assert len(matched_rows) == passed
    assert {(1, "it's\\"), (9, "it's\\"), (4, ""), (5, "")} <= set(matched_rows)


@pytest.mark.parametrize("keys", [["topic", "part"], ["topic"], []])
def test_pushdown_filter_limits_comparisons_per_row(spark, monkeypatch, keys):
    expr_spy = Mock(wraps=expr)
    monkeypatch.setattr(F, "expr", expr_spy)
    ranges_df = spark.range(240).selectExpr(
        "id % 6 AS topic", "id div 6 AS part", "10 * id AS low", "10 * id + 5 AS high"
    )
    bounds.build_pushdown_filter(
        ranges_df, "value", keys, low="low", high="high", stretch=col("low")
    )
    python_expr = (
        re.sub(r"(?<=\d)L", "", expr_spy.call_args.args[0])
        .lower()
        .replace(" = ", " == ")
    )
    for range_id, delta in itertools.product(range(0, 240, 7), [5, 6]):
        row = MagicMock()
        row.__getitem__.side_effect = {
            "topic": range_id % 6,
            "part": range_id // 6,
            "value": 10 * range_id + delta,
        }.get
        assert eval(python_expr.replace("true", "True"), {}, row) == (delta == 5)
        assert row.__getitem__.call_count <= 25


def test_pushdown_filter_is_exact_for_overlapping_and_unbounded_ranges(spark):
    rng = random.Random(1)
    topics = ["", "B", "a", "it's", "é", "\uffff", "🚗"]
    ranges = [
        (topic, low, low + rng.randrange(40))
        for topic in topics
        for low in rng.sample(range(-200, 200), 15)
    ]
    ranges += [("a", None, -150), ("B", -100, None), ("é", None, None)]
    ranges_df = spark.createDataFrame(ranges, "topic string, low long, high long")
    df = spark.range(-250, 250).withColumn("topic", explode(lit([*topics, "other"])))
    expected = {
        (value, topic)
        for value, (topic, low, high) in itertools.product(range(-250, 250), ranges)
        if (low is None or low <= value) and (high is None or value <= high)
    }
    predicate = bounds.build_pushdown_filter(
        ranges_df,
        "id",
        ["topic"],
        low="low",
        high="high",
        stretch=struct("low", "high"),
    )
    assert plain.collect_sorted(df.filter(predicate)) == sorted(expected)
    assert df.filter(
        bounds.build_pushdown_filter(ranges_df.limit(0), "id", ["topic"], low="low")
    ).isEmpty()
