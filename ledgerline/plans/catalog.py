"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerline.plans import (
    accounts,
    archive,
    fraud,
    ingestion,
    orders,
    payments,
    storage,
    topic,
    totals,
)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        ingestion,
        topic,
        archive,
        totals,
        orders,
        payments,
        accounts,
        fraud,
        storage,
    )
    for name, query in vars(module).items()
    if _is_query(query)
}
