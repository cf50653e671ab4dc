"""Retention cleanup that preserves messages a lagging consumer group has not yet read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, struct, when

from roadtally.functions.columns import sum_if
from roadtally.functions.text import byte_length
from roadtally.functions.times import HOUR, add_seconds
from roadtally.operators.joins import look_up
from roadtally.operators.latest import latest_time
from roadtally.plans.custody.store import days_of, message_table, store_messages
from roadtally.plans.readers.restarts import current_positions
from roadtally.sinks.tables import DailyTable
from roadtally.sources.tables import CAR_MESSAGES, OFFSET_COMMITS, PARTITION_KEY
from roadtally.storage import materialize, new_folder, stores_result

RETENTION_HOURS = 48


@stores_result
def expire(
    table: DailyTable, commits: DataFrame, retention_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Delete messages past retention, measured from the latest message, unless a consumer group has yet to read them.

    Returns per partition the ``deleted`` and ``kept`` counts, the size of the deleted values (``freed_bytes``),
    the number of unread messages ``held`` past retention and, if there are any, the slowest group as
    ``holding_group``. A group whose committed offset has expired does not block deletion.
    """
    positions = current_positions(commits).filter(isnotnull("next_offset"))
    slowest = F.min(struct("next_offset", "group_id")).alias("slowest")
    slowest_groups = materialize(
        positions.groupBy(struct(*PARTITION_KEY).alias("key")).agg(slowest)
    )

    def with_slowest_group(messages: DataFrame) -> DataFrame:
        return look_up(messages, struct(*PARTITION_KEY), slowest_groups)

    is_past_retention = col("msg_ts") < add_seconds(
        latest_time(table.read(), "msg_ts"), -retention_hours * HOUR
    )
    should_delete = is_past_retention & (
        isnull("slowest") | (col("msg_offset") < col("slowest.next_offset"))
    )
    metrics = {
        "deleted": count_if(should_delete),
        "kept": count_if(~should_delete),
        "freed_bytes": sum_if(should_delete, byte_length("msg_value")),
        "held": count_if(is_past_retention & ~should_delete),
    }
    by_day = with_slowest_group(table.read()).groupBy(
        *PARTITION_KEY, "slowest.group_id", "arrival_day"
    )
    daily_metrics = materialize(
        by_day.agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    if days := days_of(daily_metrics.filter(col("deleted") > 0)):
        table.replace(
            with_slowest_group(table.read(days)).filter(~should_delete),
            table.next_version,
            days,
        )
    table.purge()
    totals = daily_metrics.groupBy(*PARTITION_KEY, "group_id").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return totals.select(
        *PARTITION_KEY,
        *metrics,
        when(col("held") > 0, col("group_id")).alias("holding_group"),
    )


def expire_consumed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the messages, delete those over 48 hours old that every group has read, and report blocking groups."""
    table = message_table(spark, new_folder(spark, "expiry"))
    store_messages(CAR_MESSAGES.read(spark, data_dir), table)
    return expire(table, OFFSET_COMMITS.read(spark, data_dir))
