"""Analytics edge-case tests with hand-computed results: cutoff ties, gaps, nulls and boundaries."""

from datetime import date

import pytest

from tests.awkward import write_tables
from tests.building import arrow, make_line
from tests.comparing import assert_same_rows
from tillhouse.catalog import all_queries


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, rows, table="bronze_lines"):
        return all_queries()[name](
            spark, write_tables(tmp_path, {table: arrow(rows)})
        ).collect()

    return run_query


def test_rollup_distinguishes_null_state_from_region_subtotal(query):
    assert_same_rows(
        query(
            "geo_rollup",
            [make_line(sales="30"), make_line(state=None, city=None, sales="10")],
        ),
        [
            ("total", None, None, None, 40.0, 10.0, 1, None),
            ("region", "North", None, None, 40.0, 10.0, 1, 1.0),
            ("state", "North", "Uppland", None, 30.0, 5.0, 1, 0.75),
            ("state", "North", None, None, 10.0, 5.0, 1, 0.25),
            ("city", "North", "Uppland", "Milltown", 30.0, 5.0, 1, 1.0),
            ("city", "North", None, None, 10.0, 5.0, 1, 1.0),
        ],
    )


def test_cube_distinguishes_null_region_from_grand_total(query):
    cube = query("sales_cube", [make_line(), make_line(region=None, sales="1")])
    assert len(cube) == 8 * 2 + 8
    assert_same_rows(
        [
            (r.grain, r.region, r.sales, r.customers)
            for r in cube
            if r.grain in (13, 15)
        ],
        [(13, "North", 20.0, 1), (13, None, 1.0, 1), (15, None, 21.0, 1)],
    )


def test_growth_is_null_when_comparison_month_is_missing(query):
    sales = {
        "2023-04": "10",
        "2023-12": "40",
        "2024-01": "20",
        "2024-03": "5",
        "2024-04": "15",
    }
    months = query(
        "monthly_growth",
        [make_line(order_date=month, sales=s) for month, s in sales.items()],
    )
    assert sorted(row[1:] for row in months) == [
        (2023, 4, 10.0, None, None, 10.0, 10.0),
        (2023, 12, 40.0, None, None, 40.0, 50.0),
        (2024, 1, 20.0, -0.5, None, 20.0, 20.0),
        (2024, 3, 5.0, None, None, 25.0, 25.0),
        (2024, 4, 15.0, 2.0, 0.5, 15.0, 40.0),
    ]


def test_trailing_windows_span_exactly_7_and_28_days(query):
    units = {1: 1, 7: 10, 8: 100, 28: 1000, 29: 10_000}
    rows = [
        make_line(order_date=f"2024-03-{day}", order_quantity=str(n))
        for day, n in units.items()
    ]
    assert [row[3:] for row in sorted(query("product_rolling_sales", rows))] == [
        (1, 1, 20.0),
        (11, 11, 40.0),
        (110, 111, 60.0),
        (1000, 1111, 80.0),
        (11_000, 11_110, 80.0),
    ]


def test_top_products_break_ties_by_code_point_and_compute_share_of_full_total(query):
    rows = [make_line(product_name=name, city=None) for name in "aZYXWVUz"]
    top_products = query("top_products_per_city", rows)
    assert sorted(row[3:] for row in top_products) == [
        (n, p, 2, 1 / 8) for n, p in enumerate("UVWXY", 1)
    ]


def test_streak_crosses_year_boundary_and_ends_at_empty_month(query):
    rows = [make_line(order_date=month) for month in ("2023-12", "2024-01", "2024-03")]
    assert sorted(query("best_seller_streaks", rows)) == [
        ("Kettle", date(2023, 12, 1), date(2024, 1, 1), 2, 1, 4),
        ("Kettle", date(2024, 3, 1), date(2024, 3, 1), 1, 1, 2),
    ]


def test_abc_thresholds_are_inclusive_at_80_and_95_percent(query):
    sales = {"a": "0.70", "b": "0.10", "c": "0.10", "d": "0.05", "e": "0.05"}
    ranked = query(
        "product_abc", [make_line(product_name=p, sales=s) for p, s in sales.items()]
    )
    assert [row.abc_class for row in sorted(ranked)] == list("AABBC")
    assert [row.cumulative_share for row in sorted(ranked)] == [
        0.7,
        0.8,
        0.9,
        0.95,
        1.0,
    ]


def test_cohorts_count_calendar_months_and_skip_empty_ones(query):
    orders = [
        ("A", "2023-12-31"),
        ("A", "2024-01-01"),
        ("A", "2024-01-02"),
        ("B", "2023-12-01"),
    ]
    rows = [
        make_line(customer_name=customer, order_date=day)
        for customer, day in [*orders, ("B", "2024-03-31")]
    ]
    assert sorted(query("customer_cohorts", rows)) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0, 40.0),
        (date(2023, 12, 1), 1, 1, 2, 0.5, 40.0),
        (date(2023, 12, 1), 3, 1, 2, 0.5, 20.0),
    ]


def test_order_stats_use_earliest_month_and_discrete_quantiles(query):
    rows = [make_line(order_id=str(value), sales=str(value)) for value in range(1, 11)]
    rows += [
        make_line(order_id="10", order_date="2024-04-01", sales="5"),
        make_line(order_id=None),
    ]
    assert_same_rows(
        query("order_ticket_stats", rows), [(2024, 3, 10, 1.1, 6.0, 5.0, 9.0)]
    )


def test_lead_times_exclude_missing_and_invalid_dates(query):
    ship_dates = [
        "2024-03-05",
        "2024-03-06",
        "2024-03-08",
        "2024-03-13",
        "2024-03-04",
        "soon",
        None,
    ]
    rows = [make_line(ship_date=day) for day in ship_dates] + [
        make_line(state=None, ship_date=None)
    ]
    assert_same_rows(
        query("shipping_lead_time", rows),
        [
            ("Uppland", 2024, 7, 10.5, 2, 1, 3.0, 1, 8),
            (None, 2024, 1, 1.5, 1, 0, None, None, None),
        ],
    )


def test_label_matching_is_accent_sensitive_and_unicode_normalized(query):
    cities = ["Léon", "Léon", " LÉON ", " LÉON ", "Léon", "Leon"]
    assert_same_rows(
        query("label_variants", [make_line(city=city) for city in cities]),
        [
            ("city", " LÉON ", " LÉON ", 2, 40.0),
            ("city", "Léon", " LÉON ", 2, 40.0),
            ("city", "Léon", " LÉON ", 1, 20.0),
        ],
    )


def test_change_capture_detects_duplicate_and_invalid_rows_but_ignores_row_order(query):
    monday = date(2024, 4, 1)
    friday = date(2024, 4, 5)
    unchanged = [make_line(order_id="same"), make_line(order_id="same", sales="1")]
    snapshots = {
        monday: [
            *unchanged,
            make_line(order_id="twice"),
            make_line(order_id="gone"),
            make_line(order_id=None),
        ],
        friday: [
            *unchanged[::-1],
            *[make_line(order_id="twice")] * 2,
            make_line(order_id="dirty", sales="x"),
        ],
    }
    rows = [
        row | {"snapshot_date": day}
        for day, snapshot in snapshots.items()
        for row in snapshot
    ]
    assert sorted(query("snapshot_change_capture", rows, "snapshot_lines")) == [
        (friday, "dirty", "added", 0, 1, 0.0, 0.0),
        (friday, "gone", "removed", 1, 0, 20.0, 0.0),
        (friday, "twice", "changed", 1, 2, 20.0, 40.0),
    ]
