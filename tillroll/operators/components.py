"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of iterations grows with the
logarithm of a component's size, whereas label propagation scales with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import group_fingerprint
from tillroll.operators.combine import join_summary
from tillroll.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (``low`` < ``high``) to its ``component``, identified by its lowest node."""
    fingerprint = F.to_json(group_fingerprint("low", "high"))
    edges, metrics = materialize_with_metrics(
        edges.select("low", "high"), shape=fingerprint
    )
    prev_metrics = None
    while metrics != prev_metrics:
        prev_metrics = metrics
        prev_edges = edges
        large_star_edges = materialize(_large_star(edges))
        edges, metrics = materialize_with_metrics(
            _small_star(large_star_edges), shape=fingerprint
        )
        drop_scratch_tables(prev_edges, large_star_edges)
    roots = edges.select("low").distinct().select("low", "low")
    return edges.select("high", "low").union(roots).toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = join_summary(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined.select(F.coalesce("lowest", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = join_summary(edges, _find_min_neighbours(edges), "high")
    child_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        F.col("lowest").alias("low"), child_node.alias("high")
    ).distinct()
