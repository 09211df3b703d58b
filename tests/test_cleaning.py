"""Tests for parsing, filling defaults and validating order lines."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import explode, lit

from tests.building import collect_column, make_line, make_raw_df, silver, utc
from tests.comparing import assert_same_rows
from tillhouse.functions.dates import DOTTED, ISO, US
from tillhouse.operators.cleaning import (
    KEEP_LOSSES_POLICY,
    STANDARD_POLICY,
    CleaningPolicy,
    clean_lines,
    parse_lines,
    get_rejected_lines,
)
from tillhouse.schema import MissingColumnsError
from tillhouse.sources.inputs import read_clean

CAST_CASES = {
    "order_quantity": {
        "+7": 7,
        " 7\t": 7,
        "2147483647": 2147483647,
        "2147483648": None,
        "3.7": None,
        "3.0": None,
        "1e3": None,
        "": None,
    },
    "sales": {
        "1e3": 1000.0,
        " .5 ": 0.5,
        "-infinity": -math.inf,
        "$5": None,
        "1,234": None,
    },
    "order_date": {
        "2024": date(2024, 1, 1),
        "2024-3": date(2024, 3, 1),
        "2024-1-5 junk": date(2024, 1, 5),
        "2024-01-31T23:30:00": date(2024, 1, 31),
        "2023-02-29": None,
        "1/5/2024": None,
    },
    "discount": {None: 0.0, "NaN": 0.0, "10%": 0.0, "5.0E-2": 0.05},
    "customer_age": {"unknown": None, "999": 999.0},
}

VALIDATION_CASES = [
    ({"discount": "0.50", "profit": "0", "shipping_cost": "0"}, []),
    ({"unit_price": "NaN", "sales": "Infinity", "customer_name": " "}, []),
    ({"order_id": None, "ship_date": "pending", "state": None, "profit": "n/a"}, []),
    ({"customer_name": None}, ["required"]),
    ({"product_name": None}, ["required"]),
    ({"order_date": "13/45/2024"}, ["required"]),
    ({"sales": "NaN"}, ["required"]),
    ({"sales": "N/A"}, ["required", "sales"]),
    ({"sales": "0"}, ["sales"]),
    ({"discount": "0.51"}, ["discount"]),
    ({"discount": "-0.01", "shipping_cost": "-1"}, ["discount", "shipping_cost"]),
    ({"order_quantity": "0", "unit_price": None}, ["order_quantity", "unit_price"]),
    ({"profit": "-0.01", "unit_price": "0"}, ["profit", "unit_price"]),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CAST_CASES)
def test_parsing_is_independent_of_ansi_mode(spark, setting, name, ansi):
    with setting("spark.sql.ansi.enabled", ansi):
        parsed_df = parse_lines(
            make_raw_df(spark, [make_line(**{name: text}) for text in CAST_CASES[name]])
        )
        assert collect_column(parsed_df, name) == list(CAST_CASES[name].values())


def test_every_row_is_either_clean_or_rejected_with_reasons(spark):
    rows = [
        make_line(**overrides, notes=str(index))
        for index, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    bronze_df = make_raw_df(spark, rows)
    violations = {row.notes: [] for row in clean_lines(bronze_df).collect()}
    for row in get_rejected_lines(bronze_df).collect():
        assert row.notes not in violations
        assert row[:-2] == tuple(rows[int(row.notes)].values())
        assert row.first_rule == row.broken_rules[0]
        violations[row.notes] = row.broken_rules
    assert violations == {
        str(index): rules for index, (_, rules) in enumerate(VALIDATION_CASES)
    }


def test_preserves_extra_columns_with_special_characters_in_names(spark):
    (row,) = silver(
        spark, [make_line(**{"Store No.": 12}, order_date="2024-11-02")]
    ).collect()
    assert (row["Store No."], row.year, row.month, row.quarter) == (12, 2024, 11, 4)


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="sales, discount"):
        clean_lines(
            make_raw_df(spark, [make_line()]).drop("discount", "sales", "notes")
        )


def test_cleaning_is_idempotent(spark, awkward_tables):
    clean_df = read_clean(spark, awkward_tables)
    assert_same_rows(clean_lines(clean_df).collect(), clean_df.collect())


def test_strict_policy_raises_on_unparseable_ship_date_but_allows_null(spark):
    policy = CleaningPolicy(strict_ship_date=True)
    assert collect_column(
        clean_lines(make_raw_df(spark, [make_line(ship_date=None)]), policy),
        "ship_date",
    ) == [None]
    with pytest.raises(Exception, match="Unreadable ship date: pending"):
        clean_lines(
            make_raw_df(spark, [make_line(ship_date="pending")]), policy
        ).collect()


def test_date_styles_never_swap_day_and_month(spark):
    raw_dates = [
        "1/5/2024",
        " 1.5.2024 ",
        "13/1/2024",
        "30.2.2024",
        "1/5/24",
        "1/5/2024 9:00",
    ]
    policy = CleaningPolicy(date_styles=(ISO, US, DOTTED))
    parsed_df = parse_lines(
        make_raw_df(spark, [make_line(order_date=text) for text in raw_dates]), policy
    )
    assert collect_column(parsed_df, "order_date") == [
        date(2024, 1, 5),
        date(2024, 5, 1),
        *[None] * 4,
    ]


def test_rules_can_be_overridden_and_added(spark):
    bronze_df = make_raw_df(
        spark,
        [
            make_line(profit="-2"),
            make_line(profit="-Infinity"),
            make_line(customer_age="999"),
        ],
    )
    assert collect_column(clean_lines(bronze_df, KEEP_LOSSES_POLICY), "profit") == [
        -2.0,
        5.0,
    ]
    stricter_policy = STANDARD_POLICY.with_rule("age", "customer_age < 120")
    assert collect_column(
        get_rejected_lines(bronze_df, stricter_policy), "first_rule"
    ) == ["profit", "profit", "age"]


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_timestamps_are_converted_to_dates_in_utc(spark, setting, zone):
    timestamps = lit(
        [utc(2024, 12, 31, 23, 30), utc(2025, 1, 1, 0, 30), utc(1969, 12, 31, 23)]
    )
    with setting("spark.sql.session.timeZone", zone):
        timestamp_df = make_raw_df(spark, [make_line()]).withColumn(
            "order_date", explode(timestamps)
        )
        order_dates = collect_column(clean_lines(timestamp_df), "order_date")
    assert order_dates == [date(2024, 12, 31), date(2025, 1, 1), date(1969, 12, 31)]
