"""Recover quarantined lines that were sent with the wrong separator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from roadtally.functions.lines import has_name, name_of, repair_separator
from roadtally.operators.messages import REJECT_SCHEMA, filter_named, rejects
from roadtally.plans.upkeep.intake_log import IngestionLog
from roadtally.sinks.tables import SnapshotTable
from roadtally.sources.tables import CAR_MESSAGES, MESSAGE_COLUMNS
from roadtally.storage import new_folder


class RepairableCounts:
    """Counts per name, plus a quarantine table of rejected lines and their number of ``copies``.

    Each step writes both tables under the same version, the quarantine last, and the counts are read as of
    the quarantine's version. A step that fails between the two writes therefore has no visible effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._counts = SnapshotTable(
            spark, f"{folder}/counts", "name string, accepted bigint, repaired bigint"
        )
        self.quarantine = SnapshotTable(
            spark, f"{folder}/quarantine", f"{REJECT_SCHEMA}, copies bigint"
        )
        nameless = when(~has_name("msg_value"), struct(*MESSAGE_COLUMNS))
        self._loads = IngestionLog(
            spark,
            f"{folder}/loads",
            {"name": name_of("msg_value"), "nameless": nameless},
        )

    def load(self, messages: DataFrame) -> None:
        """Count messages that have a name and quarantine the rest, skipping any that were already loaded."""
        self._finish_loads()
        self._loads.record(messages, self._counts.next_version)
        self._finish_loads()

    def repair(self) -> None:
        """Move quarantined lines into the counts if replacing their separator with a comma makes them valid."""
        self._finish_loads()
        quarantined = self._quarantined()
        repaired_value = repair_separator("msg_value")
        repaired = filter_named(quarantined.withColumn("msg_value", repaired_value))
        self._commit(
            repaired,
            "repaired",
            quarantined.filter(~has_name(repaired_value)),
            self._counts.next_version,
        )

    def totals(self) -> DataFrame:
        return self._committed_counts().withColumn(
            "total", col("accepted") + col("repaired")
        )

    def _committed_counts(self) -> DataFrame:
        return self._counts.read(as_of=self.quarantine.next_version - 1)

    def _quarantined(self) -> DataFrame:
        """Read the quarantine table, defaulting null ``copies`` to 1."""
        return self.quarantine.read().fillna({"copies": 1})

    def _finish_loads(self) -> None:
        for version, loaded in self._loads.entries_from(self.quarantine.next_version):
            rejected = rejects(
                loaded.filter(isnull("name")).select("nameless.*", "copies")
            )
            quarantined = self._quarantined().unionByName(rejected)
            self._commit(
                loaded.filter(isnotnull("name")), "accepted", quarantined, version
            )

    def _commit(
        self, lines: DataFrame, count_column: str, quarantined: DataFrame, version: int
    ) -> None:
        columns = {"accepted": lit(0), "repaired": lit(0), count_column: col("copies")}
        increments = lines.withColumns(columns).select("name", *columns)
        self._counts.replace(
            _sum_counts(increments.unionByName(self._committed_counts())), version
        )
        self.quarantine.replace(quarantined, version)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("name").agg(
        F.sum("accepted").alias("accepted"), F.sum("repaired").alias("repaired")
    )


def repair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored lines, then repair and count the quarantined ones separated by ``;``, tab or ``|``."""
    counts = RepairableCounts(spark, new_folder(spark, "repairable_counts"))
    counts.load(CAR_MESSAGES.read(spark, data_dir))
    counts.repair()
    return counts.totals()
