"""Assign exact block quotas to shards as a global random shuffle would, without performing that shuffle.

If all blocks were shuffled and split into shards, the per-source counts in the first half of the shards
would follow a multivariate hypergeometric distribution. Sampling those counts and recursing into each
half gives every shard its share of every source while preserving exact totals (Sanders et al.,
"Efficient parallel random sampling", 2018). Each level of this tree is one projection. All randomness
is hash-based, so task retries are deterministic.

No single row holds all sources. They are processed in *bundles*, the leaves of a second binary tree.
Each bundle summarises the other sources as one total per sibling subtree along its path in that tree.
Bundles compute the same sample at a common ancestor, so they stay consistent without exchanging data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from roadtally.functions.columns import floor_div, coalesce_zero
from roadtally.llm.groups import get_shuffle_partitions
from roadtally.llm.text import uniform_hash, evaluate_once
from roadtally.operators.joins import look_up
from roadtally.storage import materialize

SOURCES_PER_BUNDLE = 64
LEVELS_PER_STAGE = 6
PERMUTATION_STEPS = 32
# Beyond this many standard deviations from the mean, the tail probability is below double precision.
TAIL_DEVIATIONS = 10


def assign_blocks_to_shards(
    quotas_df: DataFrame,
    shard_blocks: int,
    seed: int,
    bundle_sources: int = SOURCES_PER_BUNDLE,
) -> DataFrame:
    """Assign a ``shard`` to each ``block`` of each ``source_no``. All three are zero-based.

    ``quotas_df`` is a materialized table with the number of ``blocks`` per source. Shards hold at most
    ``shard_blocks`` blocks and differ in size by at most one block.
    """
    total_blocks, max_source_no = quotas_df.agg(
        coalesce_zero(F.sum("blocks")), coalesce_zero(F.max("source_no"))
    ).first()
    num_shards = max(1, -(-total_blocks // shard_blocks))
    nodes_df = _build_bundles(quotas_df, max_source_no, bundle_sources).select(
        lit(0).cast("long").alias("low"),
        lit(num_shards).cast("long").alias("high"),
        "shares",
    )
    # Negative when a node holds only sibling subtree totals and none of the bundle's own sources.
    node_source_no = array_max("shares.source_no")
    left_counts, children = _split(total_blocks, num_shards, seed)
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes_df = nodes_df.withColumn("drawn", explode(array(left_counts))).select(
            inline(children)
        )
        nodes_df = nodes_df.filter((col("low") < col("high")) & (node_source_no >= 0))
        if level % LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(
                get_shuffle_partitions(nodes_df), "low", node_source_no
            )
    # Shards get disjoint rank ranges in each source's block permutation, so no block is assigned twice.
    ranks = explode(sequence("first", col("first") + col("blocks") - 1))
    block = permute_index(col("rank"), col("quota"), xxhash64(lit(seed), "source_no"))
    return (
        nodes_df.repartition(get_shuffle_partitions(nodes_df), "low", node_source_no)
        .select(col("low").alias("shard"), inline("shares"))
        .filter(col("source_no") >= 0)
        .withColumn("rank", ranks)
        .select("source_no", block.alias("block"), "shard")
    )


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` appear in ``draws`` draws without replacement.

    Uses weighted reservoir sampling over the possible counts. Each count's weight is derived from the
    previous one's, and it replaces the current choice with probability weight / cumulative weight.
    """
    success_rate = successes / greatest(population, lit(1))
    mean = draws * success_rate
    margin = TAIL_DEVIATIONS * (sqrt(draws * success_rate * (1 - success_rate)) + 1)
    min_count = greatest(
        lit(0), draws - (population - successes), floor(mean - margin)
    ).cast("long")
    max_count = least(successes, draws, ceil(mean + margin)).cast("long")

    def build_state(choice: Column, odds: Column) -> Column:
        return struct(choice.alias("choice"), odds.alias("odds"))

    def update_state(acc: Column, count: Column) -> Column:
        # The odds are the total weight of all previous counts divided by the weight of this count.
        accept_prob = 1 / (1 + acc["odds"])
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * ((draws - count) / (population - successes - draws + count + 1))
        )
        choice = when(uniform_hash(seed, count) < accept_prob, count).otherwise(
            acc["choice"]
        )
        return build_state(choice, try_divide(1 + acc["odds"], pmf_ratio))

    return aggregate(
        sequence(min_count, max_count), build_state(min_count, lit(0.0)), update_state
    )["choice"]


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` through a random permutation of ``range(size)`` without building the full permutation.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, step), size) - position, size)
        return when(
            xxhash64(seed, step, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(PERMUTATION_STEPS)), index.cast("long"), swap_or_not
    )


def _build_bundles(
    quotas_df: DataFrame, max_source_no: int, bundle_sources: int
) -> DataFrame:
    """Build each bundle's ``shares`` in sampling order: sibling subtrees from the root down, then its sources.

    The bundle tree uses binary heap indexing. A subtree's ``source_no`` is its parent's index, offset to
    be negative. A right subtree is ``mirrored``: it receives the draws not taken by the left subtree.
    """
    depth = (max_source_no // bundle_sources).bit_length()

    def build_share(source_no: Column, mirrored: Column) -> Column:
        range_cols = (
            col("blocks").alias("quota"),
            lit(0).cast("long").alias("first"),
            "blocks",
        )
        return struct(
            source_no.cast("long").alias("source_no"),
            *range_cols,
            mirrored.alias("mirrored")
        ).alias("share")

    sources_df = quotas_df.filter(col("blocks") > 0).withColumn(
        "bundle", floor_div("source_no", bundle_sources) + 2**depth
    )
    shares_df = sources_df.select("bundle", build_share(col("source_no"), lit(False)))
    if depth:
        path_node = explode(
            array([shiftright("bundle", level) for level in range(depth)])
        )
        paths_df = (
            sources_df.groupBy("bundle")
            .agg(F.sum("blocks").alias("blocks"))
            .withColumn("node", path_node)
        )
        totals_df = materialize(
            paths_df.groupBy(col("node").alias("key")).agg(
                F.sum("blocks").alias("blocks")
            )
        )
        sibling_share = build_share(
            shiftright("node", 1) - 2**depth, mirrored=col("node") % 2 == 0
        )
        shares_df = shares_df.union(
            look_up(paths_df, col("node").bitwiseXOR(1), totals_df, "inner").select(
                "bundle", sibling_share
            )
        )
    grouped_shares = shares_df.repartition(
        get_shuffle_partitions(shares_df), "bundle"
    ).groupBy("bundle")
    return grouped_shares.agg(sort_array(collect_list("share")).alias("shares"))


def _split(total_blocks: int, num_shards: int, seed: int) -> tuple[Column, Column]:
    """Split the node for shards ``[low, high)``, returning the left half's sampled block counts and both children."""
    low, high = col("low"), col("high")
    mid = floor_div(low + high, 2)

    def get_block_offset(shard: Column) -> Column:
        return shard * (total_blocks // num_shards) + least(
            shard, lit(total_blocks % num_shards)
        )

    def build_state(population: Column, draws: Column, counts: Column) -> Column:
        return struct(
            population.alias("population"), draws.alias("draws"), counts.alias("drawn")
        )

    def sample_source(acc: Column, share: Column) -> Column:
        def update_state(sampled_count: Column) -> Column:
            count = when(share["mirrored"], acc["draws"] - sampled_count).otherwise(
                sampled_count
            )
            counts = array_append(acc["drawn"], count)
            return build_state(
                acc["population"] - share["blocks"], acc["draws"] - count, counts
            )

        draw_seed = xxhash64(lit(seed), low, high, share["source_no"])
        successes = when(
            share["mirrored"], acc["population"] - share["blocks"]
        ).otherwise(share["blocks"])
        return evaluate_once(
            hypergeometric(acc["population"], successes, acc["draws"], draw_seed),
            update_state,
        )

    def build_child(
        start: Column, end: Column, share_fn: Callable[[Column, Column], Column]
    ) -> Column:
        shares = F.filter(
            zip_with("shares", "drawn", share_fn), lambda share: share["blocks"] > 0
        )
        return struct(start.alias("low"), end.alias("high"), shares.alias("shares"))

    def get_left_share(share: Column, count: Column) -> Column:
        return share.withField("blocks", count)

    def get_right_share(share: Column, count: Column) -> Column:
        return share.withField("first", share["first"] + count).withField(
            "blocks", share["blocks"] - count
        )

    offset = get_block_offset(low)
    initial_state = build_state(
        get_block_offset(high) - offset,
        get_block_offset(mid) - offset,
        array().cast("array<long>"),
    )
    children = array(
        build_child(low, mid, get_left_share), build_child(mid, high, get_right_share)
    )
    return aggregate("shares", initial_state, sample_source)["drawn"], children
