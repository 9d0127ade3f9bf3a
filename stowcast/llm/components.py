"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration runs a few aggregations and salted joins on the edges, so neither a large component
nor a high-degree node ends up in a single task. The number of iterations grows logarithmically
with component size.

Each iteration is materialized as a Parquet table. A checkpoint would propagate the plan's size
estimate, which every join multiplies, until the driver holds numbers with millions of digits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowcast.llm.groups import with_group_aggregates
from stowcast.sources.scratch import materialize, materialize_by_column


def _edge(src_col: str, dst_col: str) -> Column:
    return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("other"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbour = F.min(F.least("node", "other")).alias("least")
    return with_group_aggregates(edges, "node", ["other"], min_neighbour)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.inline(F.array(_edge("node", "other"), _edge("other", "node")))
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    to_larger = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return to_larger.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    ).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_src = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    new_edges = _with_min_neighbour(edges).select(
        new_src.alias("node"), F.col("least").alias("other")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return (
        stats.filter((F.col("least") < F.col("node")) & (F.col("degree") > 1)).count()
        == 0
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, root`` for the graph with edges between ``left`` and ``right``.

    The root is the smallest node in a component. Roots and isolated nodes are omitted.
    """
    endpoints = [
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("other"),
    ]
    without_self_loops = pairs.filter(F.col("left") != F.col("right"))
    edges = materialize_by_column(without_self_loops.select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = materialize_by_column(
            _small_star_step(materialize(_large_star_step(edges)))
        )
    return edges.withColumnRenamed("other", "root")
