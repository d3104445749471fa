"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The edge count never
increases, and long chains collapse in a few iterations rather than one edge per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from rillmark.operators.joins import join_lookup
from rillmark.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``component``, identified by the component's smallest node.

    The smallest node itself has no output row. High-degree nodes are handled with aggregations and
    salted joins, so a node's neighbours are never collected in a single task.
    """
    src_col, dst_col = edges.columns
    links = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    links = materialize(links.where("high != low").distinct(), "components")
    while not _has_converged(links):
        for star_step in (_large_star, _small_star):
            links = materialize(star_step(links), "components")
    return links.toDF("node", "component")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    return join_lookup(links, min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = join_lookup(links, _min_neighbours(links), "high")
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has no other edges."""
    endpoints = links.select(
        posexplode(array("low", "high")).alias("links_down", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("links_down") * count("*")).alias("links"))
        .where("links > 1")
        .isEmpty()
    )
