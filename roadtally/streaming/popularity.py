"""Streaming popularity metrics: time-decayed scores, the most frequent names, and counts per known make."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    nth_value,
    unix_micros,
)

from roadtally.functions.text import fold_text
from roadtally.functions.times import HOUR, MICROS_PER_SECOND, floor_time, utc_day
from roadtally.operators.counts import add_totals, count_names, ranking_order
from roadtally.operators.joins import materialize_lookup
from roadtally.operators.makes import deduplicate_by_folded_name
from roadtally.operators.messages import filter_named
from roadtally.sinks.merged import MergedTable
from roadtally.sources.replay import DEFAULT_NUM_BATCHES, replay
from roadtally.sources.tables import CAR_MAKES, CAR_MESSAGES
from roadtally.storage import new_folder
from roadtally.streaming.job import StreamJob
from roadtally.streaming.merging import MergedStream

HALF_LIFE_SEC = 6 * HOUR

# Minimum share of all named rows for a name to count as frequent.
FREQUENT_SHARE = 0.005
# An estimate undercounts by less than 1 / NUM_COUNTERS of all named rows.
NUM_COUNTERS = 2000


class DecayedScores(MergedStream):
    """Maintains a decayed score per name: each occurrence adds a weight of one that halves every ``half_life_sec``.

    Each score is stored as of the name's latest occurrence, so it never overflows and names absent
    from a batch need no update.
    """

    def __init__(
        self, messages: DataFrame, folder: str, half_life_sec: int = HALF_LIFE_SEC
    ):
        self._half_life_sec = half_life_sec
        occurrences = filter_named(messages).select(
            "name",
            col("msg_ts").alias("as_of"),
            lit(1.0).alias("score"),
            lit(1).cast("long").alias("total"),
        )
        super().__init__(occurrences, folder)

    def combine(self, df: DataFrame) -> DataFrame:
        # Pre-aggregate scores as of the start of their period, which can be computed for each row independently.
        period_start = floor_time("as_of", self._half_life_sec)
        period_scores = df.groupBy("name", period_start.alias("period")).agg(
            F.max("as_of").alias("as_of"),
            F.sum(self._faded(col("as_of"), period_start)).alias("score"),
            F.sum("total").alias("total"),
        )
        return (
            period_scores.withColumn(
                "as_of", F.max("as_of").over(Window.partitionBy("name"))
            )
            .groupBy("name", "as_of")
            .agg(
                F.sum(self._faded(col("period"), col("as_of"))).alias("score"),
                F.sum("total").alias("total"),
            )
        )

    def current(self) -> DataFrame:
        """Return all scores decayed to the latest event time across all names."""
        scores = self.table.read()
        latest_ts = scores.agg(F.max("as_of")).scalar()
        score = least(self._faded(col("as_of"), latest_ts), col("total"))
        return scores.select("name", score.alias("score"), "total")

    def _faded(self, from_ts: Column, to_ts: Column) -> Column:
        half_lives = (unix_micros(to_ts) - unix_micros(from_ts)) / (
            self._half_life_sec * MICROS_PER_SECOND
        )
        return col("score") * F.pow(0.5, half_lives)


class FrequentNames(MergedStream):
    """Tracks frequent names in a Misra-Gries summary, using a fixed number of counters regardless of cardinality.

    Summaries are merged by summing their counters, keeping the top k, and subtracting the (k+1)th largest
    count from each (Agarwal et al., "Mergeable summaries", 2012). The row with a null name holds
    the exact number of named rows.
    """

    def __init__(self, messages: DataFrame, folder: str, counters: int = NUM_COUNTERS):
        self._counters = counters
        counter_key = explode(array("name", lit(None))).alias("name")
        super().__init__(
            filter_named(messages).select(
                counter_key, lit(1).cast("long").alias("total")
            ),
            folder,
        )

    def combine(self, df: DataFrame) -> DataFrame:
        totals = df.groupBy("name").agg(F.sum("total").alias("total"))
        top_totals = totals.orderBy(*ranking_order()).limit(self._counters + 2)
        is_counter = col("name").isNotNull()
        rank_window = Window.partitionBy(is_counter).orderBy(*ranking_order())
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = coalesce(
            nth_value("total", self._counters + 1).over(unbounded_window), lit(0)
        )
        return top_totals.withColumn("total", col("total") - decrement).filter(
            col("total") > 0
        )

    def frequent(self, share: float = FREQUENT_SHARE) -> DataFrame:
        """Return every name that may reach ``share`` of the named rows, given the error bound of ``estimate``."""
        summary = self.table.read()
        named_row_count = summary.filter(col("name").isNull()).select("total").scalar()
        estimates = summary.filter(col("name").isNotNull()).select(
            "name", col("total").alias("estimate"), named_row_count.alias("named_rows")
        )
        return estimates.filter(
            col("estimate") >= (share - 1 / self._counters) * col("named_rows")
        )


class KnownMakeCounts:
    """Counts rows per day and known make. Each day's unmatched names are grouped under a null make.

    The makes lookup is read once, at job setup. Each batch is aggregated before the join, so a name is
    normalized and looked up once rather than per message, and very common names don't skew the join.
    """

    def __init__(self, messages: DataFrame, makes: DataFrame, folder: str):
        self._makes = materialize_lookup(deduplicate_by_folded_name(makes))
        names = filter_named(messages).select(
            utc_day("msg_ts").alias("arrival_day"), "name"
        )
        self.table = MergedTable(
            messages.sparkSession,
            f"{folder}/table",
            self._match(names).schema,
            add_totals,
        )
        self.job = StreamJob.per_batch(names, self.process, folder, reads_once=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self._match(batch_df), batch_id)

    def _match(self, names: DataFrame) -> DataFrame:
        counts = count_names(names, "arrival_day").withColumn(
            "folded", fold_text("name")
        )
        joined = counts.join(self._makes, "folded", "left")
        return joined.select("arrival_day", "make_id", "make_name", "maker", "total")


def decayed_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each name's current popularity using exponential decay with a six-hour half-life."""
    with replay(
        spark, CAR_MESSAGES, data_dir, ["msg_ts", "msg_value"], DEFAULT_NUM_BATCHES
    ) as messages:
        scores = DecayedScores(messages, new_folder(spark, "fading_scores"))
        scores.job.drain()
    return scores.current()


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which names account for at least 0.5% of the named rows, using only 2,000 counters."""
    with replay(
        spark, CAR_MESSAGES, data_dir, ["msg_value"], DEFAULT_NUM_BATCHES
    ) as messages:
        summary = FrequentNames(messages, new_folder(spark, "frequent_names"))
        summary.job.drain()
    return summary.frequent()


def known_make_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day and known make, ignoring case and surrounding whitespace in names."""
    with replay(
        spark, CAR_MESSAGES, data_dir, ["msg_ts", "msg_value"], DEFAULT_NUM_BATCHES
    ) as messages:
        counts = KnownMakeCounts(
            messages, CAR_MAKES.read(spark, data_dir), new_folder(spark, "make_counts")
        )
        counts.job.drain()
    return counts.table.read()
