"""Graph algorithms on the bipartite user-merchant payment network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from ledgerline.operators.components import find_connected_components
from ledgerline.operators.hot_keys import HotKeys, skew_join
from ledgerline.scratch import materialize

# Iterations in one plan reuse the shuffled edges. Lineage is truncated after this many.
STEPS_PER_CHECKPOINT = 10


def build_edges(events: DataFrame) -> DataFrame:
    """Count events and chargebacks for each user-merchant pair."""
    return (
        events.filter("user_id is not null and merchant_id is not null")
        .groupBy("user_id", "merchant_id")
        .agg(
            count("*").alias("events"),
            count_if(col("type") == "chargeback").alias("chargebacks"),
        )
    )


def _to_nodes(df: DataFrame, kind: str, *columns: Column | str) -> DataFrame:
    node_id = col(f"{kind}_id").alias("node_id")
    return df.select(lit(kind).alias("node_kind"), node_id, *columns)


def find_payment_components(events: DataFrame, min_events: int = 3) -> DataFrame:
    """Find connected components of users and merchants linked by repeated payments.

    Each component is labelled with its smallest merchant ID. Every user is first contracted into
    one of their merchants, which leaves a much smaller merchant-only graph.
    """
    edges = materialize(build_edges(events).filter(col("events") >= min_events))
    users = edges.groupBy("user_id").agg(F.min("merchant_id").alias("home"))
    merchant_edges = skew_join(edges, users, ["user_id"]).selectExpr(
        "merchant_id as a", "home as b"
    )
    labels = find_connected_components(merchant_edges).withColumnRenamed(
        "node", "merchant_id"
    )
    users = users.withColumnRenamed("home", "merchant_id")
    merchants = materialize(
        edges.select("merchant_id")
        .unionByName(users, allowMissingColumns=True)
        .groupBy("merchant_id")
        .agg(count("user_id").alias("own_users"))
        .join(labels, "merchant_id", "left")
        .withColumn("component_id", coalesce("leader", "merchant_id"))
    )
    component_sizes = merchants.groupBy("component_id").agg(
        F.sum("own_users").alias("user_count"), count("*").alias("merchant_count")
    )
    merchants = skew_join(merchants, component_sizes, ["component_id"])
    users = skew_join(
        users, merchants, ["merchant_id"], hot=HotKeys.find(edges, ["merchant_id"])
    )
    columns = ("component_id", "user_count", "merchant_count")
    return _to_nodes(users, "user", *columns).union(
        _to_nodes(merchants, "merchant", *columns)
    )


def compute_chargeback_risk(
    events: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank for `steps` iterations, seeded from merchants with chargebacks.

    The graph is bipartite, so risk only propagates from one side to the other. The state holds one
    side's scores for two consecutive iterations, and a single join with the edges advances both.
    """
    edges = materialize(build_edges(events))
    total_chargebacks = edges.agg(F.sum("chargebacks")).first()[0] or 1
    seed_risk = {"merchant": F.sum("chargebacks") / total_chargebacks, "user": lit(0.0)}
    hot_keys = {side: HotKeys.find(edges, [f"{side}_id"]) for side in seed_risk}
    weight = F.sum("events").alias("weight")

    def aggregate_risk(risk_col: str, side: str) -> Column:
        inflow = F.sum(col(risk_col) * col("events") / col("weight"))
        return ((1 - damping) * seed_risk[side] + damping * inflow).alias(risk_col)

    def propagate(state: DataFrame, source: str, target: str) -> DataFrame:
        contributions = skew_join(edges, state, [f"{source}_id"], hot=hot_keys[source])
        risks = [aggregate_risk(name, target) for name in ("risk", "next_risk")]
        return contributions.groupBy(f"{target}_id").agg(weight, *risks)

    side, other_side = "merchant", "user"
    state = edges.groupBy("merchant_id").agg(
        weight,
        seed_risk[side].alias("risk"),
        ((1 - damping) * seed_risk[side]).alias("next_risk"),
    )
    for step in range(1, steps):
        state, side, other_side = propagate(state, side, other_side), other_side, side
        if step % STEPS_PER_CHECKPOINT == 0 or step == steps - 1:
            state = materialize(state)
    side_scores = _to_nodes(state, side, col("next_risk").alias("risk"))
    return side_scores.union(
        _to_nodes(propagate(state, side, other_side), other_side, "risk")
    )
