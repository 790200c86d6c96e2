"""Parse payment events and match them to orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from ledgerline.functions.money import total
from ledgerline.functions.text import (
    first_failure_reason,
    read_date,
    read_money,
    parse_prefixed_id,
)
from ledgerline.operators.hot_keys import HotKeys, skew_join
from ledgerline.operators.ordered import long_row_number, scan_groups

# Join key for matching payments to orders.
MATCH_KEY = ["customer_id", "dt", "amount"]
OPEN_STATES = ("created", "active")


def parse_payment_events(events: DataFrame) -> DataFrame:
    """Parse user, merchant, date and amount from strings. An invalid value nulls only its field."""
    return events.select(
        "id",
        "type",
        parse_prefixed_id(col("team_1"), "user").alias("user_id"),
        parse_prefixed_id(col("team_2"), "merchant").alias("merchant_id"),
        read_date(col("event_date")).alias("event_date"),
        read_money(col("score")).alias("amount"),
        "state",
    )


def aggregate_daily_merchant_payments(parsed_events: DataFrame) -> DataFrame:
    """Aggregate payment counts and finished and open amounts per merchant and day."""
    return (
        parsed_events.filter("type = 'transaction'")
        .groupBy("merchant_id", col("event_date").alias("dt"))
        .agg(
            count("*").alias("payment_count"),
            count_distinct("user_id").alias("user_count"),
            total(where=col("state") == "finished").alias("finished_amount"),
            total(where=col("state").isin(*OPEN_STATES)).alias("open_amount"),
            count_if(isnull("amount")).alias("unreadable_count"),
        )
        .filter("merchant_id is not null and dt is not null")
    )


def _with_match_key(
    orders: DataFrame, parsed_events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        orders.withColumnsRenamed({"id": "sale_id", "order_date": "dt"}),
        parsed_events.withColumnsRenamed(
            {"id": "event_id", "user_id": "customer_id", "event_date": "dt"}
        ),
    )


def match_to_sales(orders: DataFrame, parsed_events: DataFrame) -> DataFrame:
    """Left join orders to all payments with the same user, date and amount."""
    sales, events = _with_match_key(orders, parsed_events)
    hot_keys = HotKeys.find(events, MATCH_KEY)
    if not hot_keys:
        joined = skew_join(sales, events, MATCH_KEY, "left")
    else:
        # A left join cannot spread out skew on its right side, so hot payment keys use an
        # inner join instead, plus an anti join to recover their unmatched orders.
        is_hot = hot_keys.is_hot()
        hot_sales = sales.filter(is_hot)
        hot_events = events.filter(is_hot)
        hot_matches = skew_join(hot_events, hot_sales, MATCH_KEY, hot=hot_keys)
        paid_keys = hot_events.select(*MATCH_KEY).distinct()
        joined = (
            skew_join(sales.filter(~is_hot), events.filter(~is_hot), MATCH_KEY, "left")
            .unionByName(hot_matches)
            .unionByName(
                skew_join(hot_sales, paid_keys, MATCH_KEY, "anti"),
                allowMissingColumns=True,
            )
        )
    return joined.select(
        "sale_id", "event_id", "order_status_name", "merchant_id", "state"
    )


def reconcile_one_to_one(orders: DataFrame, parsed_events: DataFrame) -> DataFrame:
    """Match orders to payments one-to-one in id order, keeping unmatched rows from both sides."""
    sales, events = _with_match_key(
        orders, parsed_events.filter("type = 'transaction'")
    )

    def with_row_number(df: DataFrame, id_column: str) -> DataFrame:
        projected = df.select(id_column, *MATCH_KEY)
        return scan_groups(
            projected, MATCH_KEY, [id_column], {"turn": long_row_number()}
        )

    joined = with_row_number(sales, "sale_id").join(
        with_row_number(events, "event_id"), [*MATCH_KEY, "turn"], "full"
    )
    outcome = first_failure_reason(
        unpaid=isnull("event_id"), surplus=isnull("sale_id"), settled=lit(True)
    )
    return joined.select("sale_id", "event_id", outcome.alias("outcome"), *MATCH_KEY)
