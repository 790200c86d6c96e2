"""Ways to evaluate a costly expression once per row, however often its value is used."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, explode_outer, transform


def evaluate_once(value: Column) -> Column:
    """For `select` and `withColumn`: keeps later filters from getting a copy of the expression.

    The optimizer pushes a filter below a projection by inlining it, which would parse a text
    again for every field that the filter tests. It does not push one below a generator.
    """
    return explode_outer(array(value))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` within one expression, where `use` may mention its argument many times."""
    return transform(array(value), use)[0]


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Keep an expression that is slow to build, for the application in whose JVM it lives."""
    cached = lru_cache(lambda _application_id, *arguments: build(*arguments))

    @wraps(build)
    def recall(*arguments) -> Column:
        return cached(SparkSession.active().sparkContext.applicationId, *arguments)

    return recall
