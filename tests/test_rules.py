"""Unit tests for keys, labels, bands, pricing and dates, using hand-calculated values."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

from tallyhouse.functions import bands, codes, dates
from tallyhouse.functions.keys import row_digest, surrogate_key
from tallyhouse.models.intermediate import priced
from tallyhouse.timeline import Calendar
from tests.support import amount, create_df, collect_sorted, settings

LINE_SCHEMA = (
    "extended_price decimal(12,2), quantity bigint, "
    "discount_percentage decimal(12,2), tax_rate decimal(12,2)"
)


def apply_rule(spark, rule, data_type, values) -> dict:
    df = create_df(spark, f"value {data_type}", *((value,) for value in values))
    return dict(collect_sorted(df.select("value", rule(col("value")))))


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (codes.order_status_label, {"O": "open", "F": "fulfilled"}),
        (codes.order_status_label, {"P": "unknown", "o": "unknown", None: "unknown"}),
        (
            codes.order_priority_label,
            {"1-URGENT": "P0", "4-NOT SPECIFIED": None, "5-LOW": "P4"},
        ),
        (codes.is_high_priority, {"2-HIGH": True, "2-high": False, None: None}),
        (codes.return_flag_label, {"R": "returned", "A": "accepted", "A ": "unknown"}),
        (codes.is_return, {"A": False, "R": True, "N": True, "a": True, None: True}),
        (
            codes.line_status_label,
            {"P": "returned", "F": "billed", "O": "shipped", "X": None},
        ),
    ],
)
def test_codes_match_exactly(spark, rule, expected):
    assert apply_rule(spark, rule, "string", expected) == expected


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (bands.stock_status, {-1: "Low Stock", 0: "Out of Stock", 100: "Normal Stock"}),
        (
            bands.stock_status,
            {499: "Normal Stock", 500: "High Stock", None: "High Stock"},
        ),
        (
            bands.customer_balance_segment,
            {-1: "Bad Debt", 0: "Low", 2500: "Medium", None: "High"},
        ),
        (
            bands.supplier_balance_segment,
            {-1: "Negative Balance", 4999: "Low", 15000: "High"},
        ),
    ],
)
def test_band_upper_bounds_are_exclusive(spark, rule, expected):
    assert apply_rule(spark, rule, "bigint", expected) == expected


def test_surrogate_key_distinguishes_null_positions(spark):
    df = create_df(spark, "a bigint, b bigint", (1, 1), (1, None), (None, 1))
    keys = [
        key for _, _, key in collect_sorted(df.select("*", surrogate_key("a", "b")))
    ]
    assert keys == [
        md5(text).hexdigest() for text in (b"1-1", b"1-_null_", b"_null_-1")
    ]


def test_row_digest_matches_only_for_duplicate_rows(spark):
    distinct_rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        (None, None),
        ("", ""),
    ]
    df = create_df(spark, "a string, b string", *distinct_rows, *distinct_rows)
    assert df.select(*row_digest(df.columns)).distinct().count() == len(distinct_rows)


@pytest.mark.parametrize(
    ("price", "quantity", "discount", "tax", "expected"),
    [
        ("100", 3, "0.10", "0.08", ("33.333", "30", "90", "-10", "7.2", "97.2")),
        (
            "10.05",
            4,
            "0.05",
            "0.07",
            ("2.513", "2.387", "9.548", "-0.503", "0.668", "10.215"),
        ),
        (
            "-10.05",
            -4,
            "0.05",
            "0.07",
            ("2.513", "2.387", "-9.548", "0.503", "-0.668", "-10.215"),
        ),
        ("50", 0, "0", "0.02", (None, None, "50", "0", "1", "51")),
        ("50", 2, None, "0.02", ("25", None, None, None, None, None)),
    ],
)
def test_pricing_rounds_intermediate_amounts_to_three_decimals(
    spark, price, quantity, discount, tax, expected
):
    priced_df = priced(
        create_df(
            spark, LINE_SCHEMA, (amount(price), quantity, amount(discount), amount(tax))
        )
    )
    amounts_df = priced_df.select(
        "base_price",
        "discounted_price",
        "discounted_item_sales_amount",
        "item_discount_amount",
        "item_tax_amount",
        "net_item_sales_amount",
    )
    assert collect_sorted(amounts_df) == [tuple(map(amount, expected))]


def test_amount_overflow_raises(spark):
    lines_df = create_df(
        spark, LINE_SCHEMA, (Decimal(10**9), 1, Decimal(10**6), Decimal(0))
    )
    with pytest.raises(ArithmeticException):
        priced(lines_df).collect()


def test_amount_overflow_raises_without_ansi_mode(spark):
    lines_df = create_df(
        spark, LINE_SCHEMA, (Decimal(10**9), 1, Decimal(10**6), Decimal(0))
    )
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(Exception, match="an amount overflows"):
            priced(lines_df).collect()


def test_hour_truncation_ignores_daylight_saving(spark):
    expected = {datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2), None: None}
    hours = apply_rule(
        spark, lambda ts: dates.period_start(ts, "hour"), "timestamp_ntz", expected
    )
    assert hours == expected


def test_next_midnight_does_not_advance_exact_midnight(spark):
    expected = {
        datetime(2024, 3, 10): date(2024, 3, 10),
        datetime(2024, 3, 10, 0, 0, 0, 1): date(2024, 3, 11),
    }
    assert apply_rule(spark, dates.next_midnight, "timestamp_ntz", expected) == expected


def test_seconds_are_truncated_toward_zero(spark):
    noon = dates.literal(datetime(2024, 3, 10, 12))
    expected = {
        datetime(2024, 3, 10, 1, 0, 0, 1): 39_599,
        datetime(2024, 3, 10, 12, 0, 1, 9): -1,
    }
    seconds = apply_rule(
        spark, lambda ts: dates.seconds_between(ts, noon), "timestamp_ntz", expected
    )
    assert seconds == expected


def test_calendar_around_leap_day_starts_on_last_day_of_february():
    assert Calendar.around(date(2024, 2, 29)) == Calendar(
        date(2019, 2, 28), date(2024, 3, 30)
    )
