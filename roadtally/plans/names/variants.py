"""Group spelling variants of the same name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, struct

from roadtally.functions.text import fold_text
from roadtally.operators.components import connected_components
from roadtally.operators.counts import count_names
from roadtally.operators.joins import materialize_lookup
from roadtally.operators.messages import filter_named
from roadtally.operators.spelling import one_edit_links
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import materialize, stores_result

# Name lengths for which a single-character edit is treated as a typo rather than a different name.
TYPO_LENGTH_RANGE = (5, 40)


@stores_result
def group_variants(counts: DataFrame) -> DataFrame:
    """Add the variant group's most frequent name, number of names and total to each name's count.

    Names share a group if they differ only in case and padding, or are transitively connected by
    single-character edits.
    """
    names = materialize(counts.withColumn("folded", fold_text("name")))
    candidates = names.filter(length("folded").between(*TYPO_LENGTH_RANGE)).select(
        col("folded").alias("text")
    )
    components = connected_components(one_edit_links(candidates.distinct()))
    members = materialize(
        names.join(components, col("folded") == col("node"), "left").select(
            "name", "total", coalesce("component", "folded").alias("group")
        )
    )
    groups = members.groupBy("group").agg(
        F.min(struct(-col("total"), "name"))["name"].alias("leader"),
        count("*").alias("group_names"),
        F.sum("total").alias("group_total"),
    )
    return members.join(materialize_lookup(groups), "group").drop("group")


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each name so their counts can be aggregated."""
    return group_variants(count_names(filter_named(CAR_MESSAGES.read(spark, data_dir))))
