"""Retention sizing: the broker storage a topic needs for a given retention period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from roadtally.functions.columns import floor_div, coalesce_zero
from roadtally.functions.text import byte_length
from roadtally.functions.times import HOUR, MICROS_PER_SECOND, period_number
from roadtally.operators.joins import materialize_lookup
from roadtally.operators.offsets import count_messages
from roadtally.operators.ordered import with_preceding
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import materialize, stores_result

RETENTION_CHOICES_HOURS = (6, 24, 72)
# Width of the time range whose size deltas are sorted by a single task.
BLOCK_SECONDS = 10


@stores_result
def peak_retained(
    messages: DataFrame, choices_hours: Sequence[int] = RETENTION_CHOICES_HOURS
) -> DataFrame:
    """Return the peak retained key and value bytes per topic and retention period, and when it is first reached.

    A message is retained from its timestamp (inclusive) until it expires (exclusive). Duplicates count once,
    since the broker stores a message once. Hourly totals prune most hours; the remaining candidates are
    evaluated message by message.
    """
    size = byte_length("msg_key") + byte_length("msg_value")
    sized_messages = messages.withColumns(
        {"hour": period_number("msg_ts", HOUR), "size": size}
    )
    keys = ["topic", "retention_hours", "peak_hour", "held_before"]
    peak_hour = col("peak_hour")
    # In each hour, that hour's messages arrive and those from one retention period earlier expire.
    arriving_and_expiring = explode(
        array(peak_hour, peak_hour - col("retention_hours"))
    )
    candidates = _candidate_peak_hours(sized_messages, choices_hours).withColumn(
        "hour", arriving_and_expiring
    )
    events = sized_messages.join(
        materialize_lookup(candidates), ["topic", "hour"]
    ).withColumns(
        {
            "micros": unix_micros("msg_ts")
            + (peak_hour - col("hour")) * HOUR * MICROS_PER_SECOND,
            "sign": when(col("hour") == peak_hour, 1).otherwise(-1),
        }
    )
    delta_bytes = F.sum(col("sign") * col("size") * col("messages")).alias("change")
    by_timestamp = count_messages(events, *keys, "micros", "sign", "size").groupBy(
        *keys, "micros"
    )
    deltas = materialize(
        by_timestamp.agg(delta_bytes, (F.max("sign") > 0).alias("has_arrival"))
    )
    block = floor_div("micros", BLOCK_SECONDS * MICROS_PER_SECOND)
    retained_bytes = col("held_before") + coalesce_zero("earlier") + col("change")
    first_peak_ts = timestamp_micros(
        max_by("micros", struct(retained_bytes, -col("micros")))
    )
    return (
        with_preceding(
            deltas, "earlier", F.sum, "change", keys=keys, order=["micros"], block=block
        )
        .filter("has_arrival")
        .groupBy("topic", "retention_hours")
        .agg(F.max(retained_bytes).alias("peak_bytes"), first_peak_ts.alias("peak_ts"))
    )


def _candidate_peak_hours(
    sized_messages: DataFrame, choices_hours: Sequence[int]
) -> DataFrame:
    """Return each ``peak_hour`` that could contain the peak, with the bytes retained at its start (``held_before``).

    An hour qualifies if its upper bound reaches the largest end-of-hour size. The window functions process
    only one row per topic and hour.
    """
    hourly = (
        count_messages(sized_messages, "topic", "hour", "size")
        .groupBy("topic", "hour")
        .agg(F.sum(col("messages") * col("size")).alias("bytes"))
    )

    def sum_retained_bytes(hours: int) -> Column:
        window = Window.partitionBy("topic").orderBy("hour")
        return struct(
            lit(hours).alias("retention_hours"),
            coalesce_zero(F.sum("bytes").over(window.rangeBetween(-hours, -1))).alias(
                "held_before"
            ),
            F.sum("bytes").over(window.rangeBetween(1 - hours, 0)).alias("held_after"),
        )

    return (
        hourly.withColumn("choices", array(*map(sum_retained_bytes, choices_hours)))
        .select("topic", "hour", "bytes", inline("choices"))
        .withColumn(
            "reached",
            F.max("held_after").over(Window.partitionBy("topic", "retention_hours")),
        )
        .filter(col("held_before") + col("bytes") >= col("reached"))
        .select(
            "topic", "retention_hours", col("hour").alias("peak_hour"), "held_before"
        )
    )


def retention_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size each topic's storage for retention periods of six hours, one day and three days."""
    return peak_retained(CAR_MESSAGES.read(spark, data_dir))
