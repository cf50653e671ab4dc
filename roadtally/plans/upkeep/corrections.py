"""Daily counts by event time, corrected as late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from roadtally.functions.columns import coalesce_zero
from roadtally.functions.lines import event_time_of, name_of
from roadtally.functions.times import DAY, period_number, period_start, utc_day
from roadtally.operators.counts import add_totals
from roadtally.plans.upkeep.intake_log import IngestionLog
from roadtally.sinks.tables import DailyTable
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import new_folder


def event_day_table(spark: SparkSession, path: str) -> DailyTable:
    return DailyTable(
        spark, path, "event_day date, name string, total bigint", "event_day"
    )


def merge_arrivals(messages: DataFrame, table: DailyTable, through_day: int) -> None:
    """Merge messages up to the end of ``through_day`` that have not been ingested yet, regardless of age.

    Only the affected event-day partitions are rewritten. The merge is idempotent.
    """
    extra_columns = {
        "event_day": utc_day(event_time_of("msg_value")),
        "name": name_of("msg_value"),
    }
    log = IngestionLog(table.spark, f"{table.path}/arrivals", extra_columns)

    def apply_pending_entries() -> None:
        for version, arrivals in log.entries_from(table.next_version):
            table.merge(
                arrivals.select(*extra_columns, col("copies").alias("total")).dropna(),
                version,
                add_totals,
            )

    apply_pending_entries()
    log.record(
        messages.filter(col("msg_ts") < period_start(lit(through_day + 1), DAY)),
        table.next_version,
    )
    apply_pending_entries()


def diff_since_version(table: DailyTable, version: int) -> DataFrame:
    """Compare each count with its value as of ``version`` and classify the change in ``outcome``."""
    previous = table.read(as_of=version).withColumnRenamed("total", "total_before")
    outcome = (
        when(col("total_before").isNull(), "inserted")
        .when(col("total_before") != col("total"), "updated")
        .otherwise("unchanged")
    )
    joined = table.read().join(previous, ["event_day", "name"], "left")
    return joined.select(
        "event_day", "name", "total_before", "total", outcome.alias("outcome")
    )


def late_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily counts by event time, merge in the latest day's arrivals, and show what changed."""
    messages = CAR_MESSAGES.read(spark, data_dir)
    latest_day = messages.agg(
        coalesce_zero(period_number(F.max("msg_ts"), DAY))
    ).first()[0]
    table = event_day_table(spark, new_folder(spark, "event_day_counts"))
    merge_arrivals(messages, table, latest_day - 1)
    baseline_version = table.version
    merge_arrivals(messages, table, latest_day)
    return diff_since_version(table, baseline_version)
