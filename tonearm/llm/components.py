"""Connected components for graphs of any size, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.sources.scratch import materialize

LINKS_FOR_ONE_TASK = 200_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    `input_edges` has two columns of the same orderable type. Self-loops and edges with a null endpoint are ignored.

    In each iteration, every node takes its smallest neighbor as its parent. Edges to a parent are redirected to the
    grandparent, and all other edges to the parents of their endpoints. This preserves the components, never adds
    edges, and roughly halves path lengths until only star graphs remain. Both sides of every join are materialized,
    so adaptive query execution can split the skewed partitions of high-degree nodes.
    """
    edges = _materialize_edges(
        input_edges.toDF("first", "second").withColumn("moved", F.lit(True))
    )
    while (
        counts := edges.selectExpr(
            "count(*) AS links", "count_if(moved) AS moved"
        ).first()
    ).moved:
        parents = materialize(
            _coalesce_if_small(edges, counts.links)
            .groupBy("node")
            .agg(F.min("root").alias("parent"))
        )
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "root_parent"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        updated_edges = edges_with_parents.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("first"),
            F.coalesce("root_parent", "root").alias("second"),
            (~is_parent_edge | F.col("root_parent").isNotNull()).alias("moved"),
        )
        edges = _materialize_edges(_coalesce_if_small(updated_edges, counts.links))
    return edges.select("node", "root")


def _coalesce_if_small(edges: DataFrame, num_edges: int) -> DataFrame:
    """Coalesce a small edge list to one partition to avoid shuffle overhead."""
    return edges.coalesce(1) if num_edges <= LINKS_FOR_ONE_TASK else edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger endpoint to the smaller, then deduplicate and materialize them."""
    endpoints = F.greatest("first", "second").alias("node"), F.least(
        "first", "second"
    ).alias("root")
    grouped_edges = edges.filter(F.col("first") != F.col("second")).groupBy(*endpoints)
    return materialize(grouped_edges.agg(F.bool_or("moved").alias("moved")))
