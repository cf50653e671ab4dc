"""Day-ahead forecast of hourly counts for names that occur every day.

A name's mean count per hour of day is noisy, and a single spike permanently distorts it. The model
applies James-Stein shrinkage: it shrinks those means towards the pooled hourly profile of all names, to
the extent that day-to-day noise explains the name's deviation from that profile. Noise is estimated by
leave-one-day-out cross-validation, as the error from allocating each day's total to its hours using the
name's profile on the other days. A name whose days differ only in volume keeps its own profile.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
)

from roadtally.functions.columns import floor_div, coalesce_zero
from roadtally.functions.times import HOUR, period_number, period_start
from roadtally.operators.counts import count_names
from roadtally.operators.messages import with_name
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import materialize, new_folder, store

HOURS_PER_DAY = 24


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Count rows per epoch ``day``, ``hour`` of day and name. Rows without a name are grouped under null."""
    epoch_hour = period_number("msg_ts", HOUR)
    day = floor_div(epoch_hour, HOURS_PER_DAY)
    hour = pmod(epoch_hour, lit(HOURS_PER_DAY)).cast("int")
    return count_names(with_name(messages), day.alias("day"), hour.alias("hour"))


def fit(training_counts: DataFrame) -> DataFrame:
    """Fit the model on :func:`hourly_counts` and return the ``predicted`` count per eligible name and hour.

    A name is eligible if it occurs on every training day. ``baseline`` is its hourly mean before shrinkage.
    """
    num_days = max(training_counts.select("day").distinct().count(), 1)
    named_counts = training_counts.filter(col("name").isNotNull())
    total = col("total").cast("double")
    day_total = col("day_total")
    name_total = col("name_total")
    # This factor converts a day's in-sample error into its leave-one-out error.
    loo_factor = (
        try_divide(name_total * (1 - 1 / num_days), name_total - day_total) ** 2
    )
    moment_terms = {
        "baseline": total,
        "mean_square": loo_factor * total * total,
        "times_day": loo_factor * total * day_total,
    }
    moments = (
        named_counts.withColumn(
            "name_total", F.sum(total).over(Window.partitionBy("name"))
        )
        .withColumn("day_total", F.sum(total).over(Window.partitionBy("name", "day")))
        .groupBy("name", "hour")
        .agg(
            *(
                (F.sum(term) / num_days).alias(name)
                for name, term in moment_terms.items()
            )
        )
    )
    name_hour_grid = (
        named_counts.groupBy("name")
        .agg(count_distinct("day").alias("days"))
        .filter(col("days") == num_days)
        .select("name", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))).alias("hour"))
    )
    means = materialize(
        name_hour_grid.join(moments, ["name", "hour"], "left").fillna(0)
    )

    baseline = col("baseline")
    name_window = Window.partitionBy("name")
    pooled_profile = means.groupBy("hour").agg(F.sum(baseline).alias("rhythm"))
    pooled_estimate = (
        F.sum(baseline).over(name_window)
        * col("rhythm")
        / F.sum("rhythm").over(name_window)
    )
    # Mean squared residual, where the residual is the hour's count minus its expected share of the day's total.
    share = baseline / F.sum(baseline).over(name_window)
    day_mean_square = F.sum("times_day").over(name_window)
    residual_var = (
        col("mean_square") - 2 * share * col("times_day") + share**2 * day_mean_square
    )
    noise_var = F.sum("scatter").over(name_window) / max(num_days - 1, 1)
    deviation_sq = F.sum((baseline - col("shared")) ** 2).over(name_window)
    shrinkage = least(greatest(try_divide(noise_var, deviation_sq), lit(0)), lit(1))
    # Broadcast the profile, which has one row per hour of day. Round to mask float differences from summation order.
    return (
        means.join(broadcast(pooled_profile), "hour")
        .withColumns({"shared": pooled_estimate, "scatter": residual_var})
        .withColumn(
            "predicted",
            F.round((1 - shrinkage) * baseline + shrinkage * col("shared"), 6),
        )
        .select("name", "hour", "baseline", "predicted")
    )


def backtest_forecast(messages: DataFrame) -> DataFrame:
    """Hold out the latest day, fit on the earlier days, and join the forecast to that day's ``actual`` counts."""
    counts = materialize(hourly_counts(messages))
    holdout_day = counts.agg(coalesce_zero(F.max("day"))).first()[0]
    forecast = fit(counts.filter(col("day") < holdout_day))
    return forecast.join(
        counts.filter(col("day") == holdout_day), ["name", "hour"], "left"
    ).select(
        "name",
        period_start(col("hour") + holdout_day * HOURS_PER_DAY, HOUR).alias(
            "hour_start"
        ),
        coalesce_zero("total").alias("actual"),
        "predicted",
        "baseline",
    )


def sum_squared_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the forecast and baseline sums of squared errors for a :func:`backtest_forecast` result."""
    return predictions.agg(
        count("*").alias("forecasts"),
        F.sum((col("actual") - col("predicted")) ** 2).alias("forecast_error"),
        F.sum((col("actual") - col("baseline")) ** 2).alias("baseline_error"),
    )


def hourly_name_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest day's hourly counts from the preceding days, and report the error metrics."""
    folder = new_folder(spark, "forecast")
    predictions = store(
        backtest_forecast(CAR_MESSAGES.read(spark, data_dir)), f"{folder}/forecast"
    )
    store(sum_squared_errors(predictions), f"{folder}/errors").show()
    return predictions.drop("baseline")
