"""Suggestions for names that aren't on the list of makes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from roadtally.functions.text import fold_text
from roadtally.operators.counts import count_names
from roadtally.operators.joins import broadcast_if_small
from roadtally.operators.makes import deduplicate_by_folded_name
from roadtally.operators.messages import filter_named
from roadtally.operators.spelling import fuzzy_join
from roadtally.sources.tables import CAR_MAKES, CAR_MESSAGES
from roadtally.storage import materialize

MAX_EDIT_DISTANCE = 2


def suggest_makes(
    counts: DataFrame, makes: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return each unknown name with the closest make within ``max_distance`` edits, if any.

    Matching ignores case and padding. Ties are broken by the lowest make id.
    """
    known_makes = materialize(deduplicate_by_folded_name(makes))
    names = counts.withColumn("folded", fold_text("name"))
    unmatched = materialize(
        names.join(broadcast_if_small(known_makes), "folded", "left_anti")
    )
    best_matches = (
        fuzzy_join(
            unmatched,
            "folded",
            known_makes.withColumnRenamed("folded", "spelling"),
            "spelling",
            max_distance,
        )
        .groupBy("name")
        .agg(F.min(struct("distance", "make_id", "make_name")).alias("closest"))
    )
    suggestions = unmatched.join(best_matches, "name", "left")
    return suggestions.select(
        "name", "total", "closest.make_id", "closest.make_name", "closest.distance"
    )


def nearest_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest make for each counted name that does not match a known make."""
    counts = count_names(filter_named(CAR_MESSAGES.read(spark, data_dir)))
    return suggest_makes(counts, CAR_MAKES.read(spark, data_dir))
