"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a min
aggregation per node and a join, so high-degree nodes are pre-aggregated and their skewed join
partitions are split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from pinwatch.llm.tasks import store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return each linked `node` and `root`, its component's minimum id."""
    oriented_edges = input_edges.selectExpr(
        "greatest(a, b) as high", "least(a, b) as low"
    )
    edges = store(oriented_edges.where("high != low").distinct())
    while True:
        nodes = store(
            edges.selectExpr("high as node", "low as other")
            .union(edges.selectExpr("low as node", "high as other"))
            .groupBy("node")
            .agg(
                least(F.min("other"), "node").alias("root"), count("*").alias("degree")
            )
        )
        if nodes.where("root < node and degree > 1").isEmpty():
            return nodes.select("node", "root")
        roots = nodes.selectExpr("node as low", "root")
        large_star_edges = store(
            edges.join(roots, "low").selectExpr("high", "root as low").distinct()
        )
        min_neighbours = store(
            large_star_edges.groupBy("high").agg(F.min("low").alias("root"))
        )
        rewired_edges = (
            large_star_edges.join(min_neighbours, "high")
            .where("low != root")
            .select("low", "root")
        )
        edges = store(
            min_neighbours.union(rewired_edges).toDF("high", "low").distinct()
        )
