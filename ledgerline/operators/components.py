"""Connected components for graphs of any size and topology."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from ledgerline.operators.hot_keys import HotKeys, skew_join
from ledgerline.scratch import materialize


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, true, leader, false) as (node, follows)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a `leader` has no other edge."""
    nodes = (
        _edge_endpoints(edges)
        .groupBy("node")
        .agg(expr("any(follows) and count(*) > 1 as unsettled"))
    )
    return not nodes.filter("unsettled").count()


def large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours.

    The old endpoint is kept as `via` so that rows stay distinct and hot keys can still be salted.
    """
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("leader").alias("onward")
    )
    via_edges = edges.withColumnRenamed("leader", "via")
    joined = skew_join(
        via_edges, min_neighbours, ["via"], "left", replace(hot_keys, keys=["via"])
    )
    return joined.select("node", "via", coalesce("onward", "via").alias("leader"))


def small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("leader").alias("least"))
    return skew_join(edges, min_neighbours, ["node"], hot=hot_keys).selectExpr(
        "if(leader = least, node, leader) as node", "least as leader"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `leader`, the minimum node in its component.

    Leaders get no row of their own. Alternates large-star and small-star steps (Kiveris et al.,
    2014), which never add edges and converge in a logarithmic number of rounds even on a long chain.
    """
    directed = edges.filter("a != b").selectExpr(
        "greatest(a, b) as node", "least(a, b) as leader"
    )
    current_edges = materialize(directed.distinct())
    while not _is_star_forest(current_edges):
        hot_keys = HotKeys.find(_edge_endpoints(current_edges), ["node"])
        current_edges = materialize(
            small_star(large_star(current_edges, hot_keys), hot_keys).distinct()
        )
    return current_edges
