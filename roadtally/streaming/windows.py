"""Streaming windowed counts that are updated by late-arriving data, and surge alerts based on them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, unix_seconds, when

from roadtally.config import BATCH_SECONDS
from roadtally.functions.columns import coalesce_zero
from roadtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    period_number,
    utc_day,
)
from roadtally.operators.bounds import build_pushdown_filter
from roadtally.operators.counts import add_totals, count_names, count_or_quarantine
from roadtally.operators.messages import filter_named, with_event_time
from roadtally.sinks.merged import MergedTable
from roadtally.sinks.tables import SplitTables
from roadtally.sources.replay import DEFAULT_NUM_BATCHES, replay
from roadtally.sources.tables import CAR_MESSAGES, MESSAGE_COLUMNS
from roadtally.storage import materialize, new_folder
from roadtally.streaming.job import StreamJob
from roadtally.streaming.merging import MergedStream

WINDOW_COUNTS_SCHEMA = "day date, window_start timestamp, name string, total bigint"
SLIDING_WINDOW_SEC = 5 * MINUTE
DEFAULT_LATENESS_SEC = HOUR
TIME_AND_VALUE_COLUMNS = ("msg_ts", "msg_value")

# A window is a surge if its count is at least SURGE_MIN_COUNT and exceeds SURGE_FACTOR times the baseline.
SURGE_WINDOW_SEC = 5 * MINUTE
SURGE_MIN_COUNT = 20
SURGE_FACTOR = 5


def to_window_increments(df: DataFrame, time_col: str, window_sec: int) -> DataFrame:
    """Map each row to its tumbling window with a count of 1, for aggregation by ``add_totals``."""
    window_start = floor_time(time_col, window_sec)
    return df.select(
        utc_day(window_start).alias("day"),
        window_start.alias("window_start"),
        "name",
        lit(1).cast("long").alias("total"),
    )


class WatermarkedCounts:
    """Counts per arrival-time window, split into ``on_time`` and ``late`` rows.

    Open windows are held in Spark's state store, which evicts a window ``lateness_sec`` after it ends.
    Rows arriving after eviction are counted outside the state store, so ``total`` in ``table`` is complete.
    """

    def __init__(
        self,
        messages_df: DataFrame,
        folder: str,
        window_sec: int,
        lateness_sec: int = DEFAULT_LATENESS_SEC,
    ):
        named_df = filter_named(messages_df).select("msg_ts", "name")
        watermarked_df = named_df.withWatermark("msg_ts", f"{lateness_sec} seconds")
        on_time_df = count_names(
            watermarked_df, F.window("msg_ts", f"{window_sec} seconds")
        ).select(
            utc_day("window.start").alias("day"),
            col("window.start").alias("window_start"),
            "name",
            col("total").alias("on_time"),
        )
        increments_df = to_window_increments(
            named_df, "msg_ts", window_sec
        ).withColumnRenamed("total", "late")
        combined_df = on_time_df.unionByName(increments_df, allowMissingColumns=True)
        schema = f"{WINDOW_COUNTS_SCHEMA}, on_time bigint, late bigint"
        self.table = MergedTable(
            messages_df.sparkSession, f"{folder}/table", schema, self._combine, "day"
        )
        self.job = StreamJob.per_batch(
            combined_df, self.process, folder, reads_once=True, mode="update"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Consume the batch even on a retry: Spark only commits its state as the rows are read.
        counts_df = materialize(self._combine(batch_df))
        # A window's new rows are late if and only if the stateful aggregation emitted no update for it.
        self.table.upsert(
            counts_df.withColumn("late", when(col("on_time") == 0, col("late"))),
            batch_id,
        )

    @staticmethod
    def _combine(counts_df: DataFrame) -> DataFrame:
        on_time = coalesce_zero(F.max("on_time"))
        late = coalesce_zero(F.sum("late"))
        agg_exprs = (
            (on_time + late).alias("total"),
            on_time.alias("on_time"),
            late.alias("late"),
        )
        return counts_df.groupBy("day", "window_start", "name").agg(*agg_exprs)


class EventTimeCounts:
    """Counts per event-time window, stored in ``table``.

    Each batch's per-window increments are stored in ``additions``. Messages with an unparseable event time
    are quarantined in ``untimed``, with their occurrence count in ``copies``.
    """

    def __init__(
        self, messages_df: DataFrame, folder: str, window_sec: int = BATCH_SECONDS
    ):
        spark = messages_df.sparkSession
        events_df = with_event_time(filter_named(messages_df)).withColumn(
            "window_start", floor_time("event_time", window_sec)
        )
        self._batches = SplitTables(
            spark, f"{folder}/batches", self._tally(events_df).schema
        )
        self.additions = self._batches.output(
            "additions", ["window_start", "name", "total"]
        )
        self.untimed = self._batches.output("untimed", [*MESSAGE_COLUMNS, "copies"])
        self.table = MergedTable(
            spark, f"{folder}/table", WINDOW_COUNTS_SCHEMA, add_totals, "day"
        )
        self.job = StreamJob.per_batch(events_df, self.process, folder, reads_once=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._batches.append(self._tally(batch_df), batch_id)
        increments_df = self.additions.read(batch_id).drop("batch_id")
        self.table.upsert(
            increments_df.withColumn("day", utc_day("window_start")), batch_id
        )

    @staticmethod
    def _tally(events_df: DataFrame) -> DataFrame:
        has_event_time = col("window_start").isNotNull()
        counts_df = count_or_quarantine(
            events_df, has_event_time, ["window_start", "name"], MESSAGE_COLUMNS
        )
        return counts_df.withColumn(
            "output", when(has_event_time, "additions").otherwise("untimed")
        )


class SlidingCounts(MergedStream):
    """Counts over sliding arrival-time windows. Each row is stored in exactly one slide interval."""

    def __init__(
        self, messages_df: DataFrame, folder: str, step_sec: int = BATCH_SECONDS
    ):
        self._step_sec = step_sec
        super().__init__(
            to_window_increments(filter_named(messages_df), "msg_ts", step_sec),
            folder,
            "day",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return add_totals(df)

    def windows(self, window_sec: int = SLIDING_WINDOW_SEC) -> DataFrame:
        """Aggregate the per-step counts into windows of ``window_sec`` seconds that slide by one step."""
        if window_sec % self._step_sec:
            raise ValueError(
                f"a window must be a whole number of {self._step_sec}-second steps"
            )
        window = F.window(
            "window_start", f"{window_sec} seconds", f"{self._step_sec} seconds"
        )
        # Repartition by name before the sliding window expands the rows. A name has at most one row per
        # step, so the shuffle is not skewed.
        totals_df = (
            self.table.read()
            .repartition("name")
            .groupBy(window, "name")
            .agg(F.sum("total").alias("total"))
        )
        return totals_df.select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "name",
            "total",
        )


def is_surge(total: Column, prev_hour_total: Column) -> Column:
    """Check whether a count reaches the minimum and exceeds ``SURGE_FACTOR`` times the previous hour's window mean."""
    return (total >= SURGE_MIN_COUNT) & (
        total * (HOUR // SURGE_WINDOW_SEC) > SURGE_FACTOR * prev_hour_total
    )


class SurgeMonitor(MergedStream):
    """Updates :meth:`alerts` on every micro-batch. Late data can raise or retract an alert.

    Each batch reads only the counts for its own names within an hour of its own windows.
    """

    def __init__(self, messages_df: DataFrame, folder: str):
        schema = f"{WINDOW_COUNTS_SCHEMA}, hour_before bigint"
        self._flagged = MergedTable(
            messages_df.sparkSession, f"{folder}/flagged", schema, self._newest, "day"
        )
        super().__init__(
            to_window_increments(filter_named(messages_df), "msg_ts", SURGE_WINDOW_SEC),
            folder,
            "day",
            ["window_start", "name"],
        )

    def alerts(self) -> DataFrame:
        """Return the surge windows, with each name's count for the previous hour in ``hour_before``."""
        return (
            self._flagged.read()
            .filter(is_surge(col("total"), col("hour_before")))
            .drop("day")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return add_totals(df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = materialize(add_totals(batch_df))
        super().process(increments_df, batch_id)
        prev_hour_window = (
            Window.partitionBy("name")
            .orderBy(unix_seconds("window_start"))
            .rangeBetween(-HOUR, -1)
        )
        windows_df = (
            self._counts_around(increments_df)
            .join(
                increments_df.withColumnRenamed("total", "added"),
                ["day", "window_start", "name"],
                "left",
            )
            .withColumn("hour_before", F.sum("total").over(prev_hour_window))
            .withColumn("added_before", F.sum("added").over(prev_hour_window))
            .fillna(0)
        )
        total, added, hour_before, added_before = map(
            col, ["total", "added", "hour_before", "added_before"]
        )
        is_or_was_surge = is_surge(total, hour_before) | is_surge(
            total - added, hour_before - added_before
        )
        changed_df = windows_df.filter((added + added_before > 0) & is_or_was_surge)
        self._flagged.upsert(changed_df.drop("added", "added_before"), batch_id)

    def _counts_around(self, increments_df: DataFrame) -> DataFrame:
        hour_bucket = period_number("window_start", HOUR)
        bounds_df = increments_df.withColumns(
            {
                "low": add_seconds("window_start", -HOUR),
                "high": add_seconds("window_start", HOUR),
            }
        )
        range_filter = build_pushdown_filter(
            bounds_df, "window_start", low="low", high="high", stretch=hour_bucket
        )
        days = (
            bounds_df.select(explode(array(utc_day("low"), utc_day("high"))))
            .distinct()
            .collect()
        )

        def filter_counts(counts_df: DataFrame) -> DataFrame:
            return counts_df.filter(range_filter).join(
                increments_df.select("name").distinct(), "name", "left_semi"
            )

        return self.table.read([day for (day,) in days], narrow=filter_counts)

    @staticmethod
    def _newest(flagged_df: DataFrame) -> DataFrame:
        """Return the latest counts per window and name. Counts never decrease, so the maximum is the latest."""
        agg_exprs = (
            F.max(col_name).alias(col_name) for col_name in ("total", "hour_before")
        )
        return flagged_df.groupBy("day", "window_start", "name").agg(*agg_exprs)


def daily_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count names per arrival day with a one-hour watermark. Late rows are counted outside the state store."""
    with replay(
        spark, CAR_MESSAGES, data_dir, TIME_AND_VALUE_COLUMNS, DEFAULT_NUM_BATCHES
    ) as messages_df:
        counts = WatermarkedCounts(messages_df, new_folder(spark, "daily_counts"), DAY)
        counts.job.drain()
    return counts.table.read().select(col("day").alias("arrival_day"), "name", "total")


def event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count names per 30-second event-time window, so a late row updates the window it belongs to."""
    with replay(spark, CAR_MESSAGES, data_dir, batches=2) as messages_df:
        counts = EventTimeCounts(messages_df, new_folder(spark, "event_time_counts"))
        counts.job.drain()
    return counts.table.read().drop("day")


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count names in five-minute windows that slide every 30 seconds."""
    with replay(
        spark, CAR_MESSAGES, data_dir, TIME_AND_VALUE_COLUMNS, DEFAULT_NUM_BATCHES
    ) as messages_df:
        counts = SlidingCounts(messages_df, new_folder(spark, "sliding_counts"))
        counts.job.drain()
    return counts.windows()


def surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag five-minute windows in which a name occurs at more than five times its rate in the previous hour."""
    with replay(
        spark, CAR_MESSAGES, data_dir, TIME_AND_VALUE_COLUMNS, DEFAULT_NUM_BATCHES
    ) as messages_df:
        monitor = SurgeMonitor(messages_df, new_folder(spark, "surges"))
        monitor.job.drain()
    return monitor.alerts()
