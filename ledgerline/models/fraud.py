"""Supervised fraud models: one scores tables using account history, the other single messages."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    log1p,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from ledgerline.functions.money import TRANSACTION_TYPES, is_type
from ledgerline.functions.utc import DAY, HOUR, MINUTE, utc_hour_of_day
from ledgerline.operators.accounts import ACCOUNT_CURRENCY_KEYS
from ledgerline.operators.hot_keys import skew_join
from ledgerline.operators.keyed import last_per_key
from ledgerline.operators.ordered import running_sum, scan_groups
from ledgerline.operators.requests import fill_default_currency
from ledgerline.operators.time_windows import Latest, Sum, before, with_time_windows
from ledgerline.scratch import materialize, staged
from ledgerline.sources.tables import Table

# Bagging depends on partitioning, so the partition count affects the model just as the seed does:
# a fixed count gives the same forest on any cluster. Increase it to train on more cores.
TRAINING_PARTITIONS = 8

_RANDOM_FOREST_PARAMS = {
    "numTrees": 24,
    "maxDepth": 8,
    "minInstancesPerNode": 3,
    "seed": 1,
}
_MODEL_CARD_SCHEMA = {"cutoff": "timestamp", "examples": "bigint", "frauds": "bigint"}
_ACCOUNT_PROFILE_SCHEMA = {
    "account_id": "string",
    "currency": "string",
    "usual_count": "bigint",
    "usual_size": "double",
}


def get_latest_labels(
    labels: DataFrame, known_before: datetime | None = None
) -> DataFrame:
    """Return each transaction's latest non-null label as `id` and `is_fraud`. Fraud wins ties."""
    valid_labels = labels.filter("is_fraud is not null")
    if known_before:
        valid_labels = valid_labels.filter(col("labelled_at") < known_before)
    latest = last_per_key(valid_labels, ["txn_id"], ["labelled_at", "is_fraud"])
    return latest.selectExpr("txn_id as id", "is_fraud")


def size() -> Column:
    """Return the log-scaled absolute transaction amount."""
    return log1p(F.abs("amount"))


def _transaction_features() -> list[Column]:
    return [
        size(),
        expr("amount % 10 = 0"),
        utc_hour_of_day("created_at"),
        *map(is_type, TRANSACTION_TYPES),
    ]


def _to_feature_array(features: list[Column]) -> Column:
    return array(*[feature.cast("double") for feature in features])


def with_history_features(transactions: DataFrame) -> DataFrame:
    """Build point-in-time `features` from each transaction and its account's prior activity."""
    one, currency_key = lit(1), ("currency",)
    window_aggs = {
        "count_10m": Sum(one, before(10 * MINUTE)),
        "count_24h": Sum(one, before(DAY)),
        "count_ever": Sum(one, before()),
        "count_in_currency": Sum(one, before(), currency_key),
        "deposited_1h": Sum(
            when(is_type("deposit"), col("amount")), before(HOUR), currency_key
        ),
    }
    windowed = with_time_windows(
        fill_default_currency(transactions),
        **window_aggs,
        sizes=Sum(size(), before(), currency_key),
        previous_at=Latest(col("created_at"), before()),
    )
    gap_seconds = unix_seconds("created_at") - unix_seconds("previous_at")
    history_features = [
        *map(col, window_aggs),
        coalesce(gap_seconds, lit(-1)),
        zeroifnull(size() - try_divide("sizes", "count_in_currency")),
        expr("(count_in_currency + 1) / (count_ever + 1)"),
        expr("count_24h / (count_ever + 1)"),
    ]
    features = _to_feature_array(_transaction_features() + history_features).alias(
        "features"
    )
    return windowed.select("id", "created_at", features)


def _fit_forest(
    examples: DataFrame, num_partitions: int
) -> RandomForestClassificationModel:
    sorted_examples = examples.repartition(num_partitions, "id").sortWithinPartitions(
        "id"
    )
    vectors = sorted_examples.withColumn("features", array_to_vector("features"))
    return RandomForestClassifier(**_RANDOM_FOREST_PARAMS).fit(vectors)


@dataclass(frozen=True)
class FraudModel:
    """A random forest over `features`. Uses the base rate if the training data lacks a class."""

    cutoff: datetime
    base_rate: float
    forest: RandomForestClassificationModel | None

    @staticmethod
    def train(
        features_df: DataFrame,
        labels: DataFrame,
        cutoff: datetime,
        path: str,
        num_partitions: int,
    ) -> None:
        """Train on rows created and labelled before `cutoff`, and save the model to `path`."""
        before_cutoff = features_df.filter(col("created_at") < cutoff)
        labelled = before_cutoff.join(get_latest_labels(labels, cutoff), "id")
        with staged(
            labelled.selectExpr("id", "features", "double(is_fraud) as label")
        ) as examples:
            model_card = Table(
                features_df.sparkSession, f"{path}/card", _MODEL_CARD_SCHEMA
            )
            counts = examples.selectExpr(
                "count(*) as examples", "count_if(label = 1) as frauds"
            )
            model_card.replace(counts.withColumn("cutoff", lit(cutoff)))
            _, example_count, fraud_count = model_card.read().first()
            if 0 < fraud_count < example_count:
                _fit_forest(examples, num_partitions).write().overwrite().save(
                    f"{path}/forest"
                )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        cutoff, example_count, fraud_count = (
            spark.read.parquet(f"{path}/card").select(*_MODEL_CARD_SCHEMA).first()
        )
        has_forest = 0 < fraud_count < example_count
        forest = (
            RandomForestClassificationModel.load(f"{path}/forest")
            if has_forest
            else None
        )
        return cls(
            cutoff.astimezone(UTC), (fraud_count + 1) / (example_count + 2), forest
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace `features` with a `fraud_score` between 0 and 1."""
        passthrough_columns = [
            name for name in features_df.columns if name != "features"
        ]
        if self.forest is None:
            return features_df.select(
                *passthrough_columns, lit(self.base_rate).alias("fraud_score")
            )
        vectors = features_df.withColumn("features", array_to_vector("features"))
        scored = self.forest.transform(vectors)
        return scored.select(
            *passthrough_columns, vector_to_array("probability")[1].alias("fraud_score")
        )


def _with_message_features(
    df: DataFrame, txn_count: Column, log_amount_sum: Column
) -> DataFrame:
    """Add `features`, given the count and log-amount sum of the account's other transactions."""
    profile_features = [
        zeroifnull(txn_count),
        zeroifnull(size() - try_divide(log_amount_sum, txn_count)),
    ]
    return df.withColumn(
        "features", _to_feature_array(_transaction_features() + profile_features)
    )


@dataclass(frozen=True)
class MessageScorer:
    """Scores a message using its own fields and its account's profile as of the cutoff.

    Messages are scored independently, so scores do not depend on arrival order.
    """

    FIELDS = (
        "id",
        "account_id",
        "amount",
        "currency",
        "transaction_type",
        "created_at",
    )

    model: FraudModel
    habits: DataFrame

    @property
    def cutoff(self) -> datetime:
        return self.model.cutoff

    @staticmethod
    def train(
        transactions: DataFrame,
        labels: DataFrame,
        cutoff: datetime,
        path: str,
        num_partitions: int,
    ) -> None:
        before_cutoff = fill_default_currency(
            transactions.filter(col("created_at") < cutoff)
        )
        profiles = Table(
            transactions.sparkSession, f"{path}/habits", _ACCOUNT_PROFILE_SCHEMA
        )
        profiles.replace(
            before_cutoff.groupBy(*ACCOUNT_CURRENCY_KEYS).agg(
                count("*").alias("usual_count"), F.sum(size()).alias("usual_size")
            )
        )
        # Exclude each example from its own account profile (leave-one-out) to match inference.
        features_df = _with_message_features(
            skew_join(before_cutoff, profiles.read(), ACCOUNT_CURRENCY_KEYS),
            col("usual_count") - 1,
            col("usual_size") - size(),
        )
        FraudModel.train(features_df, labels, cutoff, path, num_partitions)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MessageScorer":
        return cls(
            FraudModel.load(spark, path),
            Table(spark, f"{path}/habits", _ACCOUNT_PROFILE_SCHEMA).read(),
        )

    def score(self, messages: DataFrame) -> DataFrame:
        enriched = skew_join(
            fill_default_currency(messages), self.habits, ACCOUNT_CURRENCY_KEYS, "left"
        )
        features_df = _with_message_features(
            enriched, col("usual_count"), col("usual_size")
        )
        return self.model.score(features_df)


def evaluate_scores(
    scores: DataFrame, labels: DataFrame, score_column: str = "fraud_score"
) -> DataFrame:
    """Return one row with the class counts and exact ROC AUC of the labelled scores."""
    histogram = materialize(
        scores.join(labels, "id")
        .groupBy(score_column)
        .agg(
            count_if("is_fraud").alias("frauds"),
            expr("count_if(not is_fraud) as honest"),
        )
    )
    cumulative = scan_groups(
        histogram, [], [score_column], {"honest_so_far": running_sum("honest")}
    )
    return cumulative.selectExpr(
        "zeroifnull(sum(frauds)) as frauds",
        "zeroifnull(sum(honest)) as honest",
        """try_divide(sum(frauds * (honest_so_far - honest / 2)), double(sum(frauds)) * sum(honest))
           as area_under_roc""",
    )
