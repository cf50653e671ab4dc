"""Inactivity alerts for senders, raised and closed incrementally with each batch.

The only state stored per sender is its *gaps*: the time before its first message, each long inactive
period, and the time since its last message. New messages can only shorten or split the gaps they fall
into. Gaps are partitioned by end date, so a batch reads only the open gaps and those that ended on or
after the day of its oldest message, regardless of how long the history is.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lag, lit, when

from roadtally.functions.times import HOUR, add_seconds, period_number, utc_day
from roadtally.operators.latest import latest_time
from roadtally.operators.messages import with_sender
from roadtally.operators.ordered import preceding_rows_window
from roadtally.sinks.tables import BatchTable, DailyTable
from roadtally.sources.replay import DEFAULT_NUM_BATCHES, replay
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import materialize, new_folder
from roadtally.streaming.job import StreamJob

INACTIVITY_THRESHOLD_SEC = 6 * HOUR
ALERT_SCHEMA = "sender string, silent_from timestamp, silent_until timestamp"
# Sentinel partition date for open-ended gaps.
OPEN_END_DATE = date.max


class InactivityMonitor:
    """Maintains inactivity :meth:`alerts` and records each batch's changes to them in ``events``.

    An alert is ``raised`` once event time advances more than ``threshold_sec`` past a sender's last message,
    and ``closed`` when the sender resumes. It is ``withdrawn`` if late rows show that the gap didn't
    exceed the threshold. Rows without a key never raise alerts, but still advance event time.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        threshold_sec: int = INACTIVITY_THRESHOLD_SEC,
    ):
        spark = messages.sparkSession
        self._silence_sec = threshold_sec
        self._gaps = DailyTable(
            spark,
            f"{folder}/gaps",
            f"day date, {ALERT_SCHEMA}, is_alert boolean",
            "day",
        )
        self.events = BatchTable(
            spark, f"{folder}/events", f"{ALERT_SCHEMA}, event string"
        )
        activity = with_sender(messages).select("sender", "msg_ts")
        self.job = StreamJob.per_batch(activity, self.process, folder, reads_once=True)

    def alerts(self) -> DataFrame:
        """Return all open and closed alerts. Open alerts have a null ``silent_until``."""
        return _select_alerts(self._gaps.read())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._gaps.has_reached(batch_id):
            self._update_gaps(batch_df, batch_id)
        days = self._gaps.days_written_by(batch_id)
        before, after = (
            _select_alerts(self._gaps.read(days, as_of))
            for as_of in (batch_id - 1, batch_id)
        )
        event_type = when(isnull("silent_until"), "raised").otherwise("closed")
        changed = after.subtract(before).withColumn("event", event_type)
        withdrawn = before.join(
            after, ["sender", "silent_from"], "left_anti"
        ).withColumn("event", lit("withdrawn"))
        self.events.append(changed.unionByName(withdrawn), batch_id)

    def _update_gaps(self, batch_df: DataFrame, batch_id: int) -> None:
        # A long gap can't fit inside a threshold-sized time bucket, so aggregate to one row per sender and bucket.
        buckets = batch_df.groupBy(
            "sender", period_number("msg_ts", self._silence_sec).alias("slot")
        )
        activity = materialize(
            buckets.agg(
                F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts")
            ).drop("slot")
        )
        earliest_day = activity.agg(utc_day(F.min("first_ts"))).first()[0]
        if earliest_day is None:
            return
        days = [day for day in self._gaps.days() if day >= earliest_day]
        sessions = activity.unionByName(_sessions_before_gaps(self._gaps.read(days)))
        gap_end = coalesce("silent_until", latest_time(sessions, "last_ts"))
        is_long_gap = add_seconds("silent_from", self._silence_sec) < gap_end
        gaps = _gaps_between_sessions(sessions).filter(
            is_long_gap | isnull("silent_from") | isnull("silent_until")
        )
        day = coalesce(
            utc_day("silent_until"), lit(OPEN_END_DATE.isoformat()).cast("date")
        )
        self._gaps.replace(
            gaps.withColumns(
                {"day": day, "is_alert": is_long_gap & isnotnull("sender")}
            ),
            batch_id,
            days,
        )


def _select_alerts(gaps: DataFrame) -> DataFrame:
    return gaps.filter("is_alert").select("sender", "silent_from", "silent_until")


def _sessions_before_gaps(gaps: DataFrame) -> DataFrame:
    """Return the session preceding each gap. Its ``first_ts`` is null if the previous gap is not in ``gaps``."""
    previous_end = lag("silent_until").over(
        Window.partitionBy("sender").orderBy("silent_from")
    )
    sessions = gaps.select(
        "sender", previous_end.alias("first_ts"), col("silent_from").alias("last_ts")
    )
    return sessions.filter(isnotnull("last_ts"))


def _gaps_between_sessions(sessions: DataFrame) -> DataFrame:
    """Return the gap from the end of all earlier sessions to each session, plus an open gap after the last one."""
    previous_end = F.max("last_ts").over(preceding_rows_window(["sender"], "first_ts"))
    closed_gaps = sessions.select(
        "sender",
        previous_end.alias("silent_from"),
        col("first_ts").alias("silent_until"),
    )
    open_gaps = sessions.groupBy("sender").agg(F.max("last_ts").alias("silent_from"))
    return closed_gaps.filter(isnotnull("silent_until")).unionByName(
        open_gaps, allowMissingColumns=True
    )


def silent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert whenever a sender is inactive for over six hours, and close it when the sender resumes."""
    with replay(
        spark, CAR_MESSAGES, data_dir, ["msg_ts", "msg_key"], DEFAULT_NUM_BATCHES
    ) as messages:
        monitor = InactivityMonitor(messages, new_folder(spark, "silences"))
        monitor.job.drain()
    return monitor.alerts()
