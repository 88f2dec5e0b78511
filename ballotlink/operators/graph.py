"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of steps
grows with the logarithm of a component's size, not with its diameter, and the number of edges
never grows. Each step is an aggregation and a join, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from ballotlink.operators.groups import with_group_stats
from ballotlink.operators.joins import left_join
from ballotlink.operators.quality import counted
from ballotlink.sources.folders import materialize, release_materialized


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return left_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return with_group_stats(edges, ["high"], least=F.min("low")).selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )


def connected_components(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node in that component.

    The smallest node of each component is omitted from the result.
    """
    current = materialize(
        edges.select(greatest(one, other).alias("high"), least(one, other).alias("low"))
        .filter("high != low")
        .distinct()
    )
    while True:
        updated = _small_star(_large_star(current))
        deduplicated = updated.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        deduplicated, counts = counted(deduplicated, {"moved": col("moved")})
        current, previous = materialize(deduplicated.drop("moved")), current
        release_materialized(previous)
        if not counts.get["moved"]:
            return current.toDF("node", "component")
