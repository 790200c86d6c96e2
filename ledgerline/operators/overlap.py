"""Exact set-overlap join with prefix filtering, for finding merchant pairs that share users.

With naive pairing, a single user of every merchant would make every pair a candidate. To avoid
this, each merchant excludes its `min_shared - 1` highest-degree users from candidate generation. A
qualifying pair is still generated by its lowest-degree shared user, and the excluded users are
looked up afterwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline_outer,
    pmod,
    row_number,
    size,
)

from ledgerline.operators.hot_keys import HotKeys, skew_join
from ledgerline.operators.network import build_edges
from ledgerline.operators.parallel import get_parallelism
from ledgerline.scratch import materialize

# Only users with more merchants than this are worth prefix filtering or splitting across tasks.
HEAVY_USER_MERCHANTS = 64

_VISIT_KEY = ["user_id", "merchant_id"]


def compute_merchant_overlap(
    events: DataFrame,
    min_shared: int = 3,
    heavy_user_merchants: int = HEAVY_USER_MERCHANTS,
) -> DataFrame:
    """Return merchant pairs sharing at least `min_shared` users, with their Jaccard similarity."""
    visits = materialize(build_edges(events).select(*_VISIT_KEY))
    user_degrees = visits.groupBy("user_id").agg(count("*").alias("user_merchants"))
    is_heavy = col("user_merchants") > heavy_user_merchants
    heavy_users = materialize(user_degrees.filter(is_heavy))
    heavy_visits = skew_join(visits, heavy_users, ["user_id"])
    light_visits = skew_join(visits, heavy_users, ["user_id"], "left_anti")
    # Spark applies a small rank limit before the shuffle, so large merchants cause no skew here.
    degree_window = Window.partitionBy("merchant_id").orderBy(
        desc("user_merchants"), "user_id"
    )
    rank = row_number().over(degree_window)
    excluded = (
        heavy_visits.withColumn("place", rank)
        .filter(col("place") < min_shared)
        .select(*_VISIT_KEY)
    )

    work_units = _build_light_user_work_units(light_visits).union(
        _build_heavy_user_work_units(
            heavy_visits.join(excluded, _VISIT_KEY, "left_anti"), heavy_user_merchants
        )
    )
    pairs = _with_merchant_stats(
        materialize(_count_cooccurrences(work_units)), visits, excluded
    )
    return (
        _count_shared_users(pairs, heavy_visits, min_shared)
        .filter(col("shared_users") >= min_shared)
        .withColumn(
            "overlap", expr("shared_users / (users_a + users_b - shared_users)")
        )
        .select("merchant_a", "merchant_b", "shared_users", "overlap")
    )


def _build_light_user_work_units(visits: DataFrame) -> DataFrame:
    """Build one work unit per light user, pairing their short merchant list with itself."""
    merchant_lists = visits.groupBy("user_id").agg(
        collect_list("merchant_id").alias("merchants")
    )
    return merchant_lists.selectExpr("merchants as lower", "merchants as upper")


def _build_heavy_user_work_units(visits: DataFrame, block_size: int) -> DataFrame:
    """Hash each heavy user's merchants into blocks and build one work unit per pair of blocks."""
    grid = (
        visits.withColumn("blocks", ceil(col("user_merchants") / block_size))
        .groupBy(
            "user_id", "blocks", pmod(F.hash("merchant_id"), "blocks").alias("block")
        )
        .agg(collect_list("merchant_id").alias("merchants"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
    )
    join_keys = ["user_id", "row", "col"]
    lower = grid.selectExpr(
        "user_id", "block as row", "other as col", "merchants as lower"
    )
    upper = grid.selectExpr(
        "user_id", "other as row", "block as col", "merchants as upper"
    )
    repartitioned = lower.repartition(get_parallelism(visits.sparkSession), *join_keys)
    return repartitioned.join(upper, join_keys).select("lower", "upper")


def _count_cooccurrences(work_units: DataFrame) -> DataFrame:
    return (
        work_units.select(explode("lower").alias("merchant_a"), "upper")
        .select("merchant_a", explode("upper").alias("merchant_b"))
        .filter("merchant_a < merchant_b")
        .groupBy("merchant_a", "merchant_b")
        .agg(count("*").alias("meetings"))
    )


def _with_merchant_stats(
    candidates: DataFrame, visits: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Add each merchant's user count and excluded users (at most `min_shared - 1`) to the pairs."""
    excluded_users = excluded.withColumnRenamed("user_id", "held")
    merchant_stats = (
        visits.unionByName(excluded_users, allowMissingColumns=True)
        .groupBy("merchant_id")
        .agg(count("user_id"), collect_list("held"))
    )
    pairs = candidates
    for side in "ab":
        join_keys = [f"merchant_{side}"]
        side_stats = merchant_stats.toDF(*join_keys, f"users_{side}", f"held_{side}")
        pairs = skew_join(
            pairs, side_stats, join_keys, hot=HotKeys.find(candidates, join_keys)
        )
    return pairs


def _count_shared_users(
    pairs: DataFrame, heavy_visits: DataFrame, min_shared: int
) -> DataFrame:
    """Compute `shared_users` for the candidate pairs.

    Users excluded by both merchants are counted directly; those excluded by one need a lookup.
    """
    lookups = expr("""concat(
            transform(array_except(held_a, held_b), u -> struct(u user_id, merchant_b merchant_id)),
            transform(array_except(held_b, held_a), u -> struct(u user_id, merchant_a merchant_id))
        )""")
    pair_cols = ["merchant_a", "merchant_b", "users_a", "users_b"]
    probes = materialize(
        pairs.withColumn(
            "certain", expr("meetings + size(array_intersect(held_a, held_b))")
        )
        .filter(col("certain") + size(lookups) >= min_shared)
        .select(*pair_cols, "certain", inline_outer(lookups))
    )
    matches = skew_join(probes.filter("user_id is not null"), heavy_visits, _VISIT_KEY)
    return (
        probes.unionByName(matches, allowMissingColumns=True)
        .groupBy(*pair_cols)
        .agg((F.max("certain") + count("user_merchants")).alias("shared_users"))
    )
