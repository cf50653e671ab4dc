"""Hourly anomaly scores per sender for volume, name distribution and error rate.

Each hour is scored against a leave-one-out baseline of the sender's other hours, so an incident
cannot contaminate its own baseline. Each of the three scores is roughly a z-score.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from roadtally.functions.columns import floor_to, coalesce_zero, sum_if
from roadtally.functions.lines import name_of
from roadtally.functions.text import is_damaged
from roadtally.functions.times import HOUR, period_number, period_start
from roadtally.operators.joins import materialize_lookup
from roadtally.operators.messages import filter_keyed
from roadtally.operators.offsets import count_messages
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import materialize, stores_result

HOURS_PER_DAY = 24
ANOMALY_THRESHOLD = 6.0
# Minimum number of valid lines in the sender's other hours required to score the name distribution.
MIN_HISTORY = 20
# A sender's error rate is smoothed with a prior of one error in this many lines.
PRIOR_LINES = 50


def score_hours(messages: DataFrame) -> DataFrame:
    """Score each sender from its first hour to the last hour in the table. Duplicate rows are counted once.

    ``errors`` counts lines with a missing name or invalid bytes. ``volume_score`` is negative when volume
    is lower than expected. ``mix_score`` is null when there are too few names to compare. ``score`` is the
    largest of the three in magnitude, and ``cause`` identifies it if it reaches ``ANOMALY_THRESHOLD``.
    """
    valid_name = when(~is_damaged("msg_value"), name_of("msg_value"))
    lines = filter_keyed(messages).withColumns(
        {"hour": period_number("msg_ts", HOUR), "name": valid_name}
    )
    hourly_stats = _summarize_hours(count_messages(lines, "sender", "hour", "name"))
    last_hour = messages.agg(
        coalesce_zero(period_number(F.max("msg_ts"), HOUR))
    ).first()[0]
    scored = _with_error_score(
        _with_mix_score(
            _with_volume_score(_fill_missing_hours(hourly_stats, last_hour))
        )
    )
    signals = {
        "volume": F.abs("volume_score"),
        "names": col("mix_score"),
        "errors": col("error_score"),
    }
    top_signal = greatest(
        *(
            struct(s.alias("score"), lit(cause).alias("cause"))
            for cause, s in signals.items()
        )
    )
    return scored.withColumn("strongest", top_signal).select(
        "sender",
        period_start("hour", HOUR).alias("hour_start"),
        "messages",
        "errors",
        *(
            F.round(name, 4).alias(name)
            for name in (
                "expected_messages",
                "volume_score",
                "mix_score",
                "error_score",
            )
        ),
        F.round("strongest.score", 4).alias("score"),
        when(col("strongest.score") >= ANOMALY_THRESHOLD, col("strongest.cause")).alias(
            "cause"
        ),
    )


@stores_result
def _summarize_hours(counts: DataFrame) -> DataFrame:
    """Aggregate message counts, error counts and the dot products for the mix score per sender and hour.

    With the hour's name counts as a vector h and the sender's as s, the dot products are h.h and h.s. Each
    hour's ``weight`` log-scales its contribution to s, so a single spike cannot dominate the baseline.
    """
    counts = materialize(counts)
    is_valid = col("name").isNotNull()
    valid_counts = counts.filter(is_valid)
    total = F.sum("messages")
    weights = materialize_lookup(
        valid_counts.groupBy("sender", "hour").agg(
            (log1p(total) / total).alias("weight")
        )
    )
    weighted_count = F.sum(col("weight") * col("messages")).alias("usual")
    baseline = (
        valid_counts.join(weights, ["sender", "hour"])
        .groupBy("sender", "name")
        .agg(weighted_count)
    )
    msg_count = col("messages").cast("double")
    valid_total = sum_if(is_valid, "messages")
    return (
        counts.join(materialize_lookup(baseline), ["sender", "name"], "left")
        .groupBy("sender", "hour")
        .agg(
            F.sum("messages").alias("messages"),
            sum_if(~is_valid, "messages").alias("errors"),
            try_divide(log1p(valid_total), valid_total).alias("weight"),
            sum_if(is_valid, msg_count * msg_count).alias("hour_by_hour"),
            sum_if(is_valid, msg_count * col("usual")).alias("hour_by_sender"),
        )
    )


def _fill_missing_hours(hourly_stats: DataFrame, last_hour: int) -> DataFrame:
    """Zero-fill each sender's missing hours, and add the hour-of-day seasonality of all senders as ``rhythm``."""
    hour_of_day = pmod("hour", lit(HOURS_PER_DAY)).alias("hour_of_day")
    # Sum log counts so that a single spike cannot distort the global seasonality. There are at most 24 rows.
    seasonality = hourly_stats.groupBy(hour_of_day).agg(
        F.sum(log1p("messages")).alias("rhythm")
    )
    # Explode days first and then hours, so that no single row has to hold all hours of a long history.
    day_starts = sequence(F.min("hour"), lit(last_hour), lit(HOURS_PER_DAY))
    day_hours = sequence(
        "start", least(col("start") + HOURS_PER_DAY - 1, lit(last_hour))
    )
    return (
        hourly_stats.groupBy("sender")
        .agg(day_starts.alias("starts"))
        .select("sender", explode("starts").alias("start"))
        .select("sender", explode(day_hours).alias("hour"))
        .join(hourly_stats, ["sender", "hour"], "left")
        .select("*", hour_of_day)
        .join(broadcast(seasonality), "hour_of_day", "left")
        .fillna(0)
    )


def _sum_other_hours(value: Column) -> Column:
    """Sum ``value`` over the sender's other hours. Each window partition has 24 rows per day."""
    return F.sum(value).over(Window.partitionBy("sender")) - value


def _with_volume_score(hourly_stats: DataFrame) -> DataFrame:
    """Add ``volume_score``: the Anscombe residual of a Poisson count, scaled down for overdispersed senders.

    Expected volume is estimated only from days on which the sender was active, so outages do not lower it.
    """
    msg_count = col("messages")
    seasonality = col("rhythm")
    residual = col("residual")
    day_start = floor_to("hour", HOURS_PER_DAY)
    is_active_day = (
        F.sum(msg_count).over(
            Window.partitionBy("sender").orderBy(day_start).rangeBetween(0, 0)
        )
        > 0
    )
    expected = when(
        _sum_other_hours(msg_count) > 0,
        seasonality * _sum_other_hours(msg_count) / _sum_other_hours(col("exposure")),
    )
    is_active_hour = (msg_count > 0).cast("int")
    residual_rms = sqrt(
        try_divide(
            _sum_other_hours(is_active_hour * residual**2),
            _sum_other_hours(is_active_hour),
        )
    )
    return (
        hourly_stats.withColumn(
            "exposure", when(is_active_day, seasonality).otherwise(0.0)
        )
        .withColumn("expected_messages", expected.otherwise(msg_count))
        .withColumn(
            "residual",
            2 * (sqrt(msg_count + 3 / 8) - sqrt(col("expected_messages") + 3 / 8)),
        )
        .withColumn(
            "volume_score", residual / greatest(nanvl(residual_rms, lit(1.0)), lit(1.0))
        )
    )


def _with_mix_score(hourly_stats: DataFrame) -> DataFrame:
    """Add ``mix_score``: the distance of the hour's name distribution from the baseline, relative to sampling noise."""
    hour_total = (col("messages") - col("errors")).cast("double")
    weight = col("weight")
    hour_norm_sq = col("hour_by_hour")
    baseline_total = _sum_other_hours(weight * hour_total)
    dot_product = col("hour_by_sender") - weight * hour_norm_sq
    baseline_norm_sq = (
        _sum_other_hours(weight * col("hour_by_sender")) - weight * dot_product
    )
    concentration = baseline_norm_sq / baseline_total**2
    distance_sq = (
        hour_norm_sq / hour_total**2
        - 2 * dot_product / (hour_total * baseline_total)
        + concentration
    )
    sampling_var = (1 - concentration + 1 / hour_total) * (
        1 / hour_total + _sum_other_hours(weight**2 * hour_total) / baseline_total**2
    )
    score = 2 * (sqrt(greatest(distance_sq / sampling_var, lit(1.0))) - 1)
    return hourly_stats.withColumn(
        "mix_score",
        when((hour_total > 0) & (_sum_other_hours(hour_total) >= MIN_HISTORY), score),
    )


def _with_error_score(hourly_stats: DataFrame) -> DataFrame:
    """Add ``error_score``: the excess of the hour's error rate over the baseline rate, on the arcsine scale."""
    msg_count = col("messages")
    error_count = col("errors")
    baseline_rate = (_sum_other_hours(error_count) + 1) / (
        _sum_other_hours(msg_count) + PRIOR_LINES
    )
    excess = asin(sqrt(try_divide(error_count, msg_count))) - asin(sqrt(baseline_rate))
    return hourly_stats.withColumn(
        "error_score", greatest(2 * sqrt(msg_count) * excess, lit(0.0))
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sender's hours against its baseline, and flag spikes, outages, name distribution shifts and errors."""
    return score_hours(CAR_MESSAGES.read(spark, data_dir))
