"""Distribute numbered groups of similar size evenly across partitions."""

import math

from pyspark.sql import DataFrame, GroupedData

MAX_GROUPS_PER_TASK = 32


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by an integer column with values in ``[0, num_groups)``.

    Groups are assigned to partitions round-robin. Hash partitioning would cause skew, giving some tasks
    several times the average load.
    """
    num_partitions = max(
        min(num_groups, get_shuffle_partitions(df)),
        math.ceil(num_groups / MAX_GROUPS_PER_TASK),
    )
    return df.repartitionById(num_partitions, group_col).groupBy(group_col)
