"""Operations on the manually maintained reference table of vehicle makes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from roadtally.functions.text import fold_text


def deduplicate_by_folded_name(makes: DataFrame) -> DataFrame:
    """Deduplicate makes by normalized name (``folded``), keeping the row with the lowest ID."""
    return (
        makes.filter(col("make_name").isNotNull())
        .groupBy(fold_text("make_name").alias("folded"))
        .agg(F.min(struct("make_id", "make_name", "maker")).alias("entry"))
        .select("folded", "entry.*")
    )
