"""Count time series for watched names, and daily leaderboards."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, lit, when

from roadtally.config import BATCH_SECONDS
from roadtally.functions.columns import floor_div, coalesce_zero
from roadtally.functions.times import DAY, period_number, period_start, utc_day
from roadtally.operators.counts import count_names, top_names
from roadtally.operators.joins import materialize_lookup
from roadtally.operators.messages import filter_named, with_name
from roadtally.operators.ordered import with_preceding
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import materialize

WATCHED_NAME = "Quorvane"
LEADERBOARD_PLACES = 10


def name_series(
    messages: DataFrame, names: Collection[str], interval_sec: int = BATCH_SECONDS
) -> DataFrame:
    """Return each given name's count and running total for every interval from the first message to the last."""
    # Count all other rows under a null name, because they also determine the time range of the series.
    lines = with_name(messages).withColumn(
        "name", when(col("name").isin(*names), col("name"))
    )
    counts = materialize(
        count_names(lines, period_number("msg_ts", interval_sec).alias("interval"))
    )
    start, end = counts.agg(
        coalesce_zero(F.min("interval")), coalesce_zero(F.max("interval") + 1)
    ).first()
    time_spine = messages.sparkSession.range(start, end).toDF("interval")
    series = (
        time_spine.withColumn("name", explode(lit(sorted(set(names)))))
        .join(counts, ["interval", "name"], "left")
        .withColumn("total", coalesce_zero("total"))
    )
    day = floor_div(col("interval") * interval_sec, DAY)
    return with_preceding(
        series, "earlier", F.sum, "total", keys=["name"], order=["interval"], block=day
    ).select(
        "name",
        period_start("interval", interval_sec).alias("interval_start"),
        col("total").cast("int"),
        (coalesce_zero("earlier") + col("total")).alias("running_total"),
    )


def leaderboard(daily_counts: DataFrame, top_n: int = LEADERBOARD_PLACES) -> DataFrame:
    """Return each day's top names with their share of the daily total and their previous-day rank and count.

    The previous rank may be far outside the top N. It is computed by counting the higher-ranked
    names, which avoids sorting all of a day's names.
    """
    counts = materialize(daily_counts)
    day_totals = counts.groupBy("arrival_day").agg(F.sum("total").alias("day_total"))
    previous_counts = counts.select(
        date_add("arrival_day", 1).alias("arrival_day"),
        "name",
        col("total").alias("previous_total"),
    )
    leaders = materialize(
        top_names(counts, "arrival_day", top_n).join(day_totals, "arrival_day")
    )
    leader_previous_counts = previous_counts.join(
        leaders, ["arrival_day", "name"], "left_semi"
    )
    count_diff = col("rival_total") - col("previous_total")
    previous_ranks = (
        previous_counts.toDF("arrival_day", "rival", "rival_total")
        .join(materialize_lookup(leader_previous_counts), "arrival_day")
        .filter((count_diff > 0) | ((count_diff == 0) & (col("rival") <= col("name"))))
        .groupBy("arrival_day", "name", "previous_total")
        .agg(count("*").alias("previous_place"))
    )
    return leaders.join(previous_ranks, ["arrival_day", "name"], "left").select(
        "arrival_day",
        "place",
        "name",
        "total",
        (col("total") / col("day_total")).alias("share"),
        "previous_place",
        "previous_total",
    )


def watched_name_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-batch count and running total of one car make, including batches with a zero count."""
    return name_series(CAR_MESSAGES.read(spark, data_dir), [WATCHED_NAME]).drop("name")


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top ten names with their share and previous-day rank."""
    lines = filter_named(CAR_MESSAGES.read(spark, data_dir))
    return leaderboard(count_names(lines, utc_day("msg_ts").alias("arrival_day")))
