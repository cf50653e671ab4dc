"""Consumer group metrics from the commit log: lag, commit latency and offset rewinds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from roadtally.functions.bitmaps import (
    WORD_SIZE,
    bit_of,
    count_below,
    value_at_bit,
    word_index,
)
from roadtally.functions.columns import floor_div
from roadtally.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    elapsed_ms,
    period_number,
    period_start,
)
from roadtally.operators.joins import materialize_lookup
from roadtally.operators.latest import latest_time
from roadtally.operators.offsets import offset_block, with_rank
from roadtally.operators.ordered import with_preceding, with_range_block
from roadtally.sources.tables import CAR_MESSAGES, OFFSET_COMMITS, PARTITION_KEY
from roadtally.storage import materialize

GROUP_PARTITION_KEY = ["group_id", *PARTITION_KEY]


def _ceil_to_hour(time_col: str) -> Column:
    return (floor_div(unix_micros(time_col) - 1, HOUR * MICROS_PER_SECOND) + 1).alias(
        "hour"
    )


def _hourly_running_max(
    df: DataFrame, keys: list[str], time_col: str, value: Column, last_hour: Column
) -> DataFrame:
    """Return the running maximum of ``value`` at each hour boundary, from each group's first row to ``last_hour``."""
    window = Window.partitionBy(*keys).orderBy("hour")
    fill_until = coalesce(lead("hour").over(window) - 1, last_hour)
    return (
        df.groupBy(*keys, _ceil_to_hour(time_col))
        .agg(F.max(value).alias("value"))
        .withColumns({"value": F.max("value").over(window), "until": fill_until})
        .select(*keys, explode(sequence("hour", "until")).alias("hour"), "value")
    )


def hourly_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each group's committed offset, the partition's end offset and the lag at each hour boundary."""
    timestamps = commits.select(col("committed_at").alias("time")).union(
        messages.select("msg_ts")
    )
    last_hour = period_number(latest_time(timestamps, "time"), HOUR) + 1
    positions = _hourly_running_max(
        commits,
        GROUP_PARTITION_KEY,
        "committed_at",
        struct("commit_id", "next_offset"),
        last_hour,
    )
    # Clamp timestamps to the first commit: earlier hours are never needed, even for backdated messages.
    arrivals = messages.withColumn(
        "msg_ts", greatest("msg_ts", commits.agg(F.min("committed_at")).scalar())
    )
    end_offsets = _hourly_running_max(
        arrivals, PARTITION_KEY, "msg_ts", col("msg_offset") + 1, last_hour
    )
    lag = col("end_offset") - col("next_offset")
    return (
        positions.select(*GROUP_PARTITION_KEY, "hour", "value.next_offset")
        .join(
            end_offsets.withColumnRenamed("value", "end_offset"),
            [*PARTITION_KEY, "hour"],
            "left",
        )
        .select(
            *GROUP_PARTITION_KEY,
            period_start("hour", HOUR).alias("mark_ts"),
            "next_offset",
            "end_offset",
            when(lag < 0, 0).otherwise(lag).alias("offset_lag"),
        )
    )


def compute_commit_latency(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the latency from message arrival to the first commit past its offset, per group and topic.

    Messages and commit times are both packed by bitmap word (64 offsets) and equi-joined. Messages are
    thus shuffled once, however many groups consume them, and each commit time is an array lookup.
    """
    indexed_messages = messages.withColumn("word", word_index("msg_offset"))
    packed = indexed_messages.groupBy(*PARTITION_KEY, "word").agg(
        collect_set(struct("msg_offset", "msg_ts")).alias("messages")
    )
    commit_times = _commit_times(
        commits, indexed_messages.select(*PARTITION_KEY, "word").distinct()
    )
    latency_ms = elapsed_ms("msg_ts", get("times", count_below("steps", "msg_offset")))
    return (
        packed.join(commit_times, [*PARTITION_KEY, "word"])
        .select("group_id", "topic", "steps", "times", inline("messages"))
        .withColumn("delay", latency_ms)
        .groupBy("group_id", "topic")
        .agg(
            count("*").alias("messages"),
            count_if(col("delay").isNull()).alias("uncommitted"),
            avg("delay").alias("mean_delay_ms"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def _commit_times(commits: DataFrame, offset_words: DataFrame) -> DataFrame:
    """Return when each group first committed past each offset, as a step function per bitmap word.

    ``steps`` is a bitmask of the offsets at which a step ends, and ``times`` holds each step's commit time.
    """
    word_ends = offset_words.join(
        materialize_lookup(commits.select(*GROUP_PARTITION_KEY).distinct()),
        PARTITION_KEY,
    ).select(*GROUP_PARTITION_KEY, value_at_bit("word", WORD_SIZE - 1).alias("offset"))
    covered_offsets = commits.select(
        *GROUP_PARTITION_KEY, (col("next_offset") - 1).alias("offset"), "committed_at"
    ).dropna()
    steps = with_preceding(
        covered_offsets.unionByName(word_ends, allowMissingColumns=True)
        .groupBy(*GROUP_PARTITION_KEY, "offset")
        .agg(F.min("committed_at").alias("committed_at")),
        "passed_at",
        F.min,
        "committed_at",
        keys=GROUP_PARTITION_KEY,
        order=["offset"],
        block=offset_block("offset"),
        descending=True,
    )
    step = struct("offset", least("committed_at", "passed_at").alias("time"))
    return steps.groupBy(*GROUP_PARTITION_KEY, word_index("offset").alias("word")).agg(
        bit_or(bit_of("offset")).alias("steps"),
        sort_array(collect_list(step))["time"].alias("times"),
    )


def find_rewinds(commits: DataFrame) -> DataFrame:
    """Return the commits that moved a group's offset backwards, each with its ``previous_offset``."""
    positions = with_range_block(
        commits.filter(col("next_offset").isNotNull()),
        *GROUP_PARTITION_KEY,
        "commit_id",
    )
    with_previous = with_preceding(
        positions,
        "previous",
        F.max,
        struct("commit_id", "next_offset"),
        keys=GROUP_PARTITION_KEY,
        order=["commit_id"],
        block="block",
    )
    previous_offset = col("previous.next_offset")
    return with_previous.filter(col("next_offset") < previous_offset).select(
        "commit_id",
        *GROUP_PARTITION_KEY,
        "committed_at",
        "next_offset",
        previous_offset.alias("previous_offset"),
    )


def with_replayed_count(rewinds: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the number of stored messages each rewind replays: the rank difference between its two offsets."""
    rewinds = materialize(rewinds)
    endpoints = rewinds.withColumn(
        "end", explode(array("next_offset", "previous_offset"))
    )
    ranked = with_rank(endpoints, "end", messages)
    return ranked.groupBy(*rewinds.columns).agg(
        (F.max("rank") - F.min("rank")).alias("replayed")
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly offset lag per consumer group and partition."""
    return hourly_lag(
        OFFSET_COMMITS.read(spark, data_dir), CAR_MESSAGES.read(spark, data_dir)
    )


def commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from a message's arrival until each consumer group commits it."""
    return compute_commit_latency(
        OFFSET_COMMITS.read(spark, data_dir), CAR_MESSAGES.read(spark, data_dir)
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List offset rewinds and the number of messages each caused its group to replay."""
    return with_replayed_count(
        find_rewinds(OFFSET_COMMITS.read(spark, data_dir)),
        CAR_MESSAGES.read(spark, data_dir),
    )
