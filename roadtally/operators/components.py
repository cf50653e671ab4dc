"""Connected components of an undirected graph, using randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration merges every node into the neighbor that ranks first in a new pseudo-random order. This
shrinks the graph by a constant factor, so even a long chain converges in O(log n) iterations, and the
edges of a giant component are contracted away instead of causing skew on one key. High-degree nodes
are hot keys in the early iterations, which the joins handle by salting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from roadtally.operators.joins import look_up
from roadtally.storage import materialize, stores_result


@stores_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another by ``edges`` (``left``, ``right``).

    Each component is labeled with one of its nodes.
    """
    edges = materialize(_deduplicate_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        targets = materialize(_merge_targets(edges, seed=len(mappings)))
        # Pointer jumping (following the target's own target) saves about a third of the iterations.
        mappings.append(
            materialize(_relabel(targets.toDF("node", "target"), "target", targets))
        )
        edges = materialize(
            _deduplicate_edges(
                _relabel(_relabel(edges, "left", mappings[-1]), "right", mappings[-1])
            )
        )
    # Compose the mappings in reverse, smallest first, so only the final join involves all nodes.
    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel(
            mapping.toDF("node", "component"), "component", materialize(components)
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    non_loop_edges = edges.filter(col("left") != col("right"))
    return non_loop_edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    ).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbors."""
    left, right = (
        struct(
            xxhash64(lit(seed), endpoint).alias("priority"), col(endpoint).alias("node")
        )
        for endpoint in ("left", "right")
    )
    return (
        edges.select(
            explode(array("left", "right")).alias("_from"),
            least(left, right).alias("first"),
        )
        .groupBy("_from")
        .agg(F.min("first")["node"].alias("_to"))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Remap ``column`` using a materialized (old, new) ``mapping``. Unmatched values are unchanged."""
    joined = look_up(df, col(column), mapping.toDF("key", "_to"))
    return joined.withColumn(column, coalesce("_to", column)).drop("_to")
