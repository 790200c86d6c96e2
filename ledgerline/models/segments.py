"""Behavioural segmentation of accounts by transaction count and type mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log, stddev_pop

from ledgerline.functions.money import TRANSACTION_TYPES, is_type
from ledgerline.scratch import materialize

_SHARE_COLUMNS = [f"{txn_type}_share" for txn_type in TRANSACTION_TYPES]


def segment_accounts(transactions: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster accounts with k-means on standardised log transaction count and type shares.

    Segments are numbered from least to most active, so their IDs are comparable across runs.
    """
    shares = [
        avg(is_type(t).cast("double")).alias(name)
        for t, name in zip(TRANSACTION_TYPES, _SHARE_COLUMNS)
    ]
    accounts = materialize(
        transactions.groupBy("account_id").agg(count("*").alias("txn_count"), *shares)
    )
    raw_features = [log("txn_count"), *map(F.col, _SHARE_COLUMNS)]
    stats = accounts.select(
        *[array(avg(col), stddev_pop(col)) for col in raw_features]
    ).first()
    scaled = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(raw_features, stats)
        if stddev
    ]
    if not scaled:
        return accounts.withColumn("segment", lit(0))
    features = array_to_vector(array(*scaled)).alias("features")
    # Many accounts have identical features, so fit on distinct points weighted by account count.
    points = (
        accounts.groupBy("txn_count", *_SHARE_COLUMNS).count().select(features, "count")
    )
    model = KMeans(k=num_segments, weightCol="count", seed=1).fit(points)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment = lit([sorted(centroids).index(centroid) for centroid in centroids])[
        F.col("prediction")
    ]
    clustered = model.transform(accounts.select("*", features))
    return clustered.select(*accounts.columns, segment.alias("segment"))
