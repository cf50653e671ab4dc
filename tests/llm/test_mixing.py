"""Test mixing targets against iterative redistribution, and shard assignment against its expected distribution."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from roadtally.llm.hypergeometric import assign_blocks_to_shards, hypergeometric
from roadtally.llm.mixing import MixConfig, mix_sources, plan_mix
from roadtally.llm.queries import DOCUMENTS, mixed_sources
from tests import plain
from tests.llm.corpus import (
    assert_user_columns_preserved,
    make_document,
    create_df,
    make_edge_case_documents,
    generate_text,
    records,
    split,
    with_conflicting_columns,
)


def redistribute_targets(sizes, weights, volume, max_epochs):
    capped = {}
    while True:
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        targets = {
            source: remaining * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in targets
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_source_word_counts_match_targets_on_sample_data(spark, sample_dir):
    docs = {
        doc["doc_id"]: doc
        for doc in pq.read_table(DOCUMENTS.path(sample_dir)).to_pylist()
    }
    sizes, sampled_words = Counter(), Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(split(doc["text"]))
    targets = redistribute_targets(
        sizes,
        {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    result = mixed_sources(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(docs)
    for row in result:
        assert (row.size, row.source_size) == (
            len(split(docs[row.doc_id]["text"])),
            sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_mixing_edge_case_rows_is_independent_of_input_order(spark):
    sources = ["books"] * 5 + ["web"] * 40 + ["unlisted"] * 5 + [None] * 9
    rows = [
        make_document(n, generate_text(n, 50 + n), source)
        for n, source in enumerate(sources)
    ]
    rows += [*make_edge_case_documents(), make_document(900, "", "silent")]
    config = MixConfig(
        {"books": 5, "web": 1, None: 0.02, "silent": 1},
        volume=0.9,
        max_epochs=3,
        block_words=100,
        shard_blocks=200,
    )
    mixed_df = mix_sources(
        with_conflicting_columns(create_df(spark, rows), "Size", "shard"), config
    )
    result = records(mixed_df)
    reversed_result = records(
        mix_sources(create_df(spark, rows[::-1], partitions=1), config)
    )
    assert_user_columns_preserved(result)
    assert "Python" not in plain.get_physical_plan(mixed_df)

    def count_samples(mixed):
        return Counter(
            (row["doc_id"], row["text"], row["epoch"], row["shard"], row["shuffle_key"])
            for row in mixed
        )

    assert count_samples(result) == count_samples(reversed_result)
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split(text))
    for row in result:
        assert len(split(row["text"])) == row["taken"] > 0
        sampled_words[row["source"]] += row["taken"]
    targets = redistribute_targets(sizes, {"unlisted": 0, **config.weights}, 0.9, 3)
    assert sampled_words["books"] == 3 * sizes["books"]
    assert all(
        abs(sampled_words[source] - target) < 3 for source, target in targets.items()
    )


def test_plan_indexes_and_allocates_thousands_of_sources_across_partitions(
    spark, settings, either_join
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [
        *sorted(
            f"{prefix}{n}" for prefix in ("Z", "a", "\uffee", "🚗") for n in range(500)
        ),
        None,
    ]
    sizes = {name: 1 + n * n % 37 for n, name in enumerate(names)}
    rows = [
        make_document(n, generate_text(n, size), name)
        for n, (name, size) in enumerate(sizes.items())
    ]
    config = MixConfig(
        (3, 1, 2), volume=1.5, max_epochs=2, block_words=10, shard_blocks=1000
    )
    targets = redistribute_targets(
        sizes, {name: config.weights[n % 3] for n, name in enumerate(names)}, 1.5, 2
    )
    plan = records(plan_mix(create_df(spark, rows[::-1]), config))
    assert {row["key"]["source"]: row["target"] for row in plan} == pytest.approx(
        targets
    )
    assert all(
        abs(sum(draw["taken"] for draw in row["draws"]) - row["target"]) <= 0.5
        for row in plan
    )


@pytest.mark.parametrize("bundle_sources", [1, 3, 64])
def test_assigns_each_block_once_and_balances_shards(spark, bundle_sources):
    quotas = {0: 700, 1: 1, 2: 0, 3: 299}
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "source_no int, blocks long"
    )
    assignments = assign_blocks_to_shards(
        quotas_df, shard_blocks=15, seed=1, bundle_sources=bundle_sources
    ).collect()
    assert sorted((row.source_no, row.block) for row in assignments) == [
        (s, b) for s, n in quotas.items() for b in range(n)
    ]
    shard_sizes = Counter(row.shard for row in assignments)
    assert (sorted(shard_sizes), set(shard_sizes.values())) == (
        list(range(67)),
        {14, 15},
    )
    source0_counts = Counter(row.shard for row in assignments if row.source_no == 0)
    variance = sum(
        (source0_counts[shard] - 0.7 * size) ** 2 for shard, size in shard_sizes.items()
    ) / len(shard_sizes)
    assert 0.5 < variance / (15 * 0.7 * 0.3) < 1.6
    assert (
        len({row.shard for row in assignments if row.source_no == 0 and row.block < 20})
        > 12
    )


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(num_samples, *params):
        sample_col = hypergeometric(
            *(lit(param).cast("long") for param in params), col("id")
        )
        return [
            value for (value,) in spark.range(num_samples).select(sample_col).collect()
        ]

    observed = Counter(draw_samples(5000, 20, 14, 9))
    for successes in range(10):
        assert observed[successes] / 5000 == pytest.approx(
            math.comb(14, successes) * math.comb(6, 9 - successes) / math.comb(20, 9),
            abs=0.02,
        )
    assert all(
        abs(successes - 15_000_000) < 12_000
        for successes in draw_samples(3, 10**8, 3 * 10**7, 5 * 10**7)
    )


@pytest.mark.parametrize(
    "settings", [{"weights": []}, {"weights": [-1]}, {"weights": [1], "max_epochs": 0}]
)
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
