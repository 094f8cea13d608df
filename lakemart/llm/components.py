"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

An edge is a row (`high`, `low`) with high > low. Adjacency lists are never collected. Instead, the
minimum neighbour is aggregated and joined back, so adaptive query execution (AQE) can split the
skewed partitions caused by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.steps import Store


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Deriving the join key from an aggregate hides its partitioning from the planner. The next
    # join then reads two plain shuffles, the only plan shape that AQE skew handling supports.
    min_df = edges.groupBy("high").agg(
        F.max("high").alias("node"), F.min("low").alias("smallest")
    )
    return min_df.select(F.col("node").alias(join_key), "smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_get_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_get_min_neighbours(edges, "high"), "high")
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("leaf"), F.count("*").alias("edges")
    )
    return degrees.where("leaf = 1 AND edges > 1").isEmpty()


def connected_components(pairs: DataFrame, materialise: Store) -> DataFrame:
    """Return (`node`, `root`) for each non-root node, where `root` is its component's minimum id.

    `pairs` has two id columns, in either order, and may contain duplicates. `materialise`
    truncates the lineage.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    )
    edges = materialise(edges.where("high > low").distinct())
    while not _has_converged(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges.toDF("node", "root")


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the ids in `column` with the roots of their components."""
    joined = df.join(components.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).select(df.columns)
