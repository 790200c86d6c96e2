"""Tests for string parsers and UTC date and time arithmetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from ledgerline.functions import text, utc
from tests.support import frame, to_sorted_tuples

MONEY_CASES = {
    "1.005": Decimal("1.01"),
    "-1.005": Decimal("-1.01"),
    "1.00499999999999999999999999999999999999999999": Decimal("1.00"),
    "+007": Decimal(7),
    "1.5E2": Decimal(150),
    "15e-000000001": Decimal("1.5"),
    "99999999.994": Decimal("99999999.99"),
    "0e999": Decimal(0),
    "1e-999999999": Decimal(0),
    **dict.fromkeys(["99999999.995", "1e999999999"]),
    **dict.fromkeys(["", " 1", "1\n", ".5", "5.", "1,5", "NaN", "١"]),
}
INTEGER_CASES = {
    "+12": 12,
    "-9223372036854775808": -(2**63),
    "0" * 30 + "7": 7,
    **dict.fromkeys(["9223372036854775808", "1.0", "1e2", " 1", "", "-"]),
}
DATE_CASES = {
    "2024-02-29": date(2024, 2, 29),
    **dict.fromkeys(["2025-02-29", "0000-01-01"]),
    **dict.fromkeys(["2024", "2024-2-9", "2024-01-19 ", "2024-01-19T00"]),
}
TIMESTAMP_CASES = {
    "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    **dict.fromkeys(
        [
            "2025-01-01T24:00:00Z",
            "2025-04-31T00:00:00Z",
            "2025-01-01T00:00:00",
            "today",
            "",
        ]
    ),
}
USER_ID_CASES = {
    "user_007": 7,
    "user_" + "9" * 18: 10**18 - 1,
    **dict.fromkeys(
        ["user_" + "9" * 19, "user_", "USER_1", " user_1", "user_1\n", "merchant_1"]
    ),
}


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (text.read_money, MONEY_CASES),
        (text.read_integer, INTEGER_CASES),
        (text.read_date, DATE_CASES),
        (text.read_instant, TIMESTAMP_CASES),
        (lambda value: text.parse_prefixed_id(value, "user"), USER_ID_CASES),
    ],
    ids=["money", "integer", "date", "instant", "user"],
)
def test_parser_accepts_only_valid_formats(spark, reader, cases):
    expected = {**cases, None: None}
    input_df = frame(spark, {"value": "string"}, [(value,) for value in expected])
    assert (
        dict(to_sorted_tuples(input_df.select("value", reader(col("value")))))
        == expected
    )


def test_utc_arithmetic_ignores_session_time_zone(spark):
    before_dst_change = lit(datetime(2025, 3, 9, 2, 30, 59, 999_999, UTC))
    before_epoch = lit(datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC))
    result = spark.range(1).select(
        utc.utc_day(before_dst_change),
        utc.utc_week(before_dst_change),
        utc.period_start(before_dst_change, utc.HOUR),
        utc.plus_seconds(before_dst_change, utc.DAY),
        utc.format_utc(before_dst_change, "dd-HH-mm-ss"),
        utc.utc_month(before_epoch),
        utc.utc_hour_of_day(before_epoch),
    )
    assert to_sorted_tuples(result) == [
        (
            date(2025, 3, 9),
            date(2025, 3, 3),
            datetime(2025, 3, 9, 2, tzinfo=UTC),
            datetime(2025, 3, 10, 2, 30, 59, 999_999, UTC),
            "09-02-30-59",
            date(1969, 12, 1),
            23,
        )
    ]
