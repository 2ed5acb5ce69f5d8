"""Check column expressions against examples and plain Python. Inputs are synthetic, many intentionally malformed."""

from __future__ import annotations

import calendar
import hashlib
import itertools
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimloom.functions import dates, parsing, rules, text
from claimloom.functions.keys import surrogate_key
from claimloom.functions.measures import safe_divide
from tests.samples import make_df_from_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` with ``values`` as column ``v`` and return a mapping of input to result."""
    df = make_df_from_tuples(spark, [(value,) for value in values], f"v {data_type}")
    return dict(df.select("v", expression).collect())


def assert_evaluates_to(spark, expression, expected, data_type="string"):
    assert evaluate(spark, expression, expected, data_type) == expected


def test_amount_parses_plain_decimals_and_rounds_to_cents(spark):
    valid = {
        "12.345": "12.35",
        "-12.345": "-12.35",
        " +7 ": "7",
        "0.004": "0",
        "9" * 16: "9" * 16,
        "007.5": "7.5",
    }
    invalid = [
        "N/A",
        "$1,200",
        "1,200",
        "1e3",
        "NaN",
        "9" * 17,
        "9" * 16 + ".995",
        "",
        "5\n",
        "- 5",
        "٣",
        None,
    ]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_evaluates_to(spark, parsing.amount(F.col("v")), expected)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.decimals(-(10**12), 10**12, places=4), min_size=50))
def test_amount_rounds_half_away_from_zero(spark, numbers):
    expected = {
        f"{number:f}": number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for number in numbers
    }
    assert_evaluates_to(spark, parsing.amount(F.col("v")), expected)


def test_whole_number_rejects_non_integers_and_overflow(spark):
    expected = {"01": 1, " -3 ": -3, "+2": 2, "2147483647": 2**31 - 1}
    invalid = ["2.0", "2.7", "each", "2147483648", "", "1 2", None]
    assert_evaluates_to(
        spark, parsing.whole_number(F.col("v")), expected | dict.fromkeys(invalid)
    )


def test_iso_date_rejects_invalid_and_partial_dates(spark):
    invalid = [
        "2025-02-29",
        "2025-3-4",
        "2025-03",
        "2025-03-04 10:00",
        "0000-01-01",
        "03/04/2025",
        "",
        None,
    ]
    expected = {" 2024-02-29 ": date(2024, 2, 29), "9999-12-31": date.max}
    assert_evaluates_to(
        spark, parsing.iso_date(F.col("v")), expected | dict.fromkeys(invalid)
    )


def test_date_parsing_uses_first_valid_format(spark):
    fourth_of_march = [
        "2025-03-04",
        "03/04/2025",
        " 3/4/2025  ",
        "03/4/2025",
        "04-03-2025",
    ]
    invalid = [
        "13/4/2025",
        "31/02/2025",
        "03-25-2025",
        "20250304",
        "3/4/25",
        "pending",
        "",
        None,
    ]
    expected = dict.fromkeys(fourth_of_march, date(2025, 3, 4)) | {
        "25/04/2025": date(2025, 4, 25)
    }
    assert_evaluates_to(
        spark, parsing.any_layout_date(F.col("v")), expected | dict.fromkeys(invalid)
    )


def test_only_spaces_are_trimmed(spark):
    assert_evaluates_to(
        spark,
        text.blank_to_null(F.col("v")),
        {" a ": "a", "  ": None, "": None, None: None, "\t": "\t"},
    )
    assert_evaluates_to(
        spark,
        text.is_blank(F.col("v")),
        {" a ": False, "  ": True, None: True, "\t": False},
    )


def test_first_number_keeps_leading_zeros(spark):
    assert_evaluates_to(
        spark,
        text.first_number(F.col("v")),
        {"86-92": "86", "POS 02": "02", "OTHER": None, None: None},
    )


def test_surrogate_key_is_sha256_of_concatenated_columns(spark):
    rows = [("Medicare", "1"), ("é", None), (None, None)]
    keys = (
        make_df_from_tuples(spark, rows, "a string, b string")
        .select(surrogate_key("a"), surrogate_key("a", "b"))
        .collect()
    )
    hash_inputs = [("Medicare", "Medicare||1"), ("é", "é||"), ("", "||")]
    assert keys == [
        tuple(hashlib.sha256(value.encode()).hexdigest() for value in pair)
        for pair in hash_inputs
    ]


def count_months_brute_force(start, end):
    def add_months(months):
        year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
        return date(
            year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
        )

    if start is None or end is None:
        return 0
    return next(
        months
        for months in itertools.count()
        if add_months(months) > min(end, dates.REPORTING_HORIZON)
    )


def test_count_covered_months_matches_brute_force(spark):
    month_ends = (
        date(2024, 1, 28),
        date(2024, 2, 27),
        date(2025, 2, 26),
        date(2025, 3, 28),
        date(2025, 12, 28),
    )
    boundary_dates = [
        None,
        date(9999, 12, 31),
        *(base + timedelta(offset) for base in month_ends for offset in range(5)),
    ]
    spans_df = make_df_from_tuples(
        spark,
        itertools.product(boundary_dates, boundary_dates),
        "first date, last date",
    )
    for start, end, months in spans_df.select(
        "*", dates.count_covered_months("first", "last")
    ).collect():
        assert months == count_months_brute_force(start, end), (start, end)


def test_age_in_years_uses_absolute_difference(spark):
    expected = {date(2021, 12, 31): 4.0, date(2029, 12, 31): 4.0, None: None}
    assert_evaluates_to(
        spark, dates.age_in_years("v", date(2025, 12, 31)), expected, "date"
    )


def test_date_key_and_year_month_formats(spark):
    assert_evaluates_to(
        spark, dates.date_key("v"), {date(2025, 3, 4): 20250304, None: None}, "date"
    )
    assert_evaluates_to(
        spark,
        dates.year_month("v"),
        {date(2025, 3, 4): "2025-03", date(999, 1, 1): "0999-01", None: None},
        "date",
    )


def test_timestamp_in_dst_gap_is_preserved(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 7)
    literal = dates.timestamp_literal(timestamp)
    epoch_micros = (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert spark.range(1).select(
        literal, F.unix_micros(dates.to_utc_instant(literal))
    ).first() == (timestamp, epoch_micros)


def test_payer_rules_are_case_sensitive(spark):
    assert_evaluates_to(
        spark,
        rules.known_payer("v"),
        {"Medicaid": "Medicaid", "medicaid": None, None: None},
    )
    factors = {
        "Medicaid": "0.60",
        "Medicare Supplement": "0.80",
        "medicaid": "0.70",
        None: "0.70",
    }
    assert_evaluates_to(
        spark,
        rules.allowed_factor("v"),
        {payer: Decimal(factor) for payer, factor in factors.items()},
    )


def test_rx_claim_place_of_service_and_age_band_rules(spark):
    assert_evaluates_to(
        spark, rules.is_rx_claim("v"), {"rx": 1, "Pharmacy": 1, "P": 0, None: 0}
    )
    assert_evaluates_to(
        spark,
        rules.place_of_service_bucket("v"),
        {"02": "02", "2": "OTHER", "POS 11": "OTHER", None: "OTHER"},
    )
    bands = {0.0: "0-17", 17.9: "0-17", 18.0: "18-34", 65.0: "65+", None: None}
    assert_evaluates_to(spark, rules.age_band(F.col("v")), bands, "double")


def test_safe_divide_returns_null_for_zero_denominator(spark):
    assert_evaluates_to(
        spark, safe_divide(F.lit(1), "v"), {4: 0.25, 0: None, None: None}, "int"
    )
