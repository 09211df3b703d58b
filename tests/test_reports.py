"""Test reports on small inputs with hand-calculated expected results."""

from datetime import date

from tests.building import (
    collect_column,
    make_delivery_line,
    make_line,
    make_raw_df,
    silver,
    utc,
)
from tests.comparing import assert_same_rows
from tillhouse.analytics.customers import segment_history
from tillhouse.analytics.trends import yearly_bridge
from tillhouse.plans.changes import find_restated_months
from tillhouse.plans.gold import YEARLY
from tillhouse.quality.consistency import audit_line_amounts, impute_locations
from tillhouse.quality.deliveries import compute_arrival_lag_distribution, compute_drift
from tillhouse.sources.inputs import Snapshots


def test_amount_audit_classifies_each_discrepancy(spark):
    rows = [
        make_line(sales="20.01"),
        make_line(sales="18", discount="0.1"),
        make_line(sales="18", discount="10%"),
        make_line(sales="9.99"),
        make_line(sales="20.02"),
        make_line(unit_price="NaN"),
    ]
    assert_same_rows(
        [row[-4:] for row in audit_line_amounts(silver(spark, rows)).collect()],
        [
            (18.0, 20.0, -2.0, "discount_lost"),
            (9.99, 20.0, -10.01, "too_low"),
            (20.02, 20.0, 0.02, "too_high"),
            (20.0, None, None, "unverifiable"),
        ],
    )


def test_imputed_state_is_consistent_with_region(spark):
    complete = [make_line(region="East", state="Eastland")] * 20 + [
        make_line(region="South", state="Southland")
    ]
    incomplete = [
        make_line(region=region, state=None)
        for region in ("East", "South", "West", None)
    ]
    assert_same_rows(
        impute_locations(silver(spark, complete + incomplete))
        .select("region", "likely_state")
        .collect(),
        [
            ("East", "Eastland"),
            ("South", "Southland"),
            ("West", None),
            (None, "Eastland"),
        ],
    )


def test_state_is_not_imputed_for_ambiguous_city(spark):
    complete = [
        make_line(),
        make_line(city="Twin"),
        make_line(city="Twin", state="Lowland"),
    ]
    incomplete = [
        make_line(region=None, state=None),
        make_line(region=None, state=None, city="Twin"),
    ]
    imputed_df = impute_locations(silver(spark, complete + incomplete))
    assert_same_rows(
        imputed_df.select("city", "likely_state", "likely_region").collect(),
        [("Milltown", "Uppland", "North"), ("Twin", None, None)],
    )


def test_arrival_lag_deduplicates_resent_lines(spark):
    on_time = make_delivery_line(1, 1, utc(2024, 3, 6, 23, 59))
    late = make_delivery_line(2, 1, utc(2024, 3, 20))
    lag_df = compute_arrival_lag_distribution(
        make_raw_df(spark, [on_time, late, late]), waiting_days=[0, 1, 15]
    )
    assert collect_column(lag_df, "share") == [0.0, 0.5, 1.0]


def test_drift_detects_valid_lines_with_sales_in_cents(spark):
    history_df = silver(spark, [make_line()] * 3)
    distances = compute_drift(
        history_df, silver(spark, [make_line(sales="2000")] * 3 + [make_line()])
    ).collect()
    assert [tuple(row) for row in distances if row.distance] == [
        ("sales_digits", 0.75, "2", -0.75)
    ]


def test_restatement_alerts_on_removed_month_but_not_on_growth(spark):
    monday = date(2024, 4, 1)
    tuesday = date(2024, 4, 2)
    months_by_snapshot = {monday: [1, 2, 3], tuesday: [2, 3, 3]}
    rows = [
        make_line(snapshot_date=day, order_date=f"2024-{month}")
        for day, months in months_by_snapshot.items()
        for month in months
    ]
    assert_same_rows(
        find_restated_months(Snapshots.of(make_raw_df(spark, rows))).collect(),
        [
            (tuesday, 2024, 1, "removed", 1, 0, 20.0, 0.0, 5.0, 0.0, True),
            (tuesday, 2024, 3, "changed", 1, 2, 20.0, 40.0, 5.0, 10.0, False),
        ],
    )


def test_profit_only_change_restates_month(spark):
    profit_by_snapshot = {date(2024, 4, 1): "1.00", date(2024, 4, 2): "9.00"}
    rows = [
        make_line(snapshot_date=day, profit=profit)
        for day, profit in profit_by_snapshot.items()
    ]
    (month,) = find_restated_months(Snapshots.of(make_raw_df(spark, rows))).collect()
    assert month[3:] == ("changed", 1, 1, 20.0, 20.0, 1.0, 9.0, False)


def test_yearly_bridge_reconciles_with_added_and_removed_categories(spark):
    records = [("2023", "Home", "20"), ("2023", "Toys", "5000"), ("2024", "Home", "20")]
    records += [("2024", None, "7000"), ("2012", "Home", "1")]
    rows = [
        make_line(order_date=year, product_category=category, sales=sales)
        for year, category, sales in records
    ]
    bridge = yearly_bridge(silver(spark, rows)).collect()
    assert_same_rows(
        bridge,
        [
            ("Home", 2024, 20.0, 0.0, 0.0, 0.0, 0.0, 20.0),
            ("Toys", 2024, 5000.0, 0.0, 0.0, 0.0, -5000.0, 0.0),
            (None, 2024, 0.0, 0.0, 0.0, 7000.0, 0.0, 7000.0),
        ],
    )
    sales_by_year = {
        row.year: row.sales for row in YEARLY.compute(silver(spark, rows)).collect()
    }
    assert (
        sum(sum(row[3:7]) for row in bridge)
        == sales_by_year[2024] - sales_by_year[2023]
    )


def test_yearly_bridge_decomposes_year_over_year_change(spark):
    previous = [
        make_line(order_date="2023"),
        make_line(order_date="2023", product_name="Rope", sales="7"),
    ]
    current = [
        make_line(order_quantity="3", sales="33"),
        make_line(product_name="Tent", sales="50"),
    ]
    (bridge,) = yearly_bridge(silver(spark, previous + current)).collect()
    assert bridge == ("Home", 2024, 27.0, 10.0, 3.0, 50.0, -7.0, 83.0)


def test_returning_to_previous_segment_starts_new_period(spark):
    segments = ["Household", "HOUSEHOLD ", None, "Trade", "Household"]
    rows = [
        make_line(order_date=f"2024-{n}", customer_segment=s)
        for n, s in enumerate(segments, 1)
    ]
    assert_same_rows(
        segment_history(silver(spark, rows)).drop("customer_name").collect(),
        [
            (date(2024, 1, 1), date(2024, 4, 1), "household", None),
            (date(2024, 4, 1), date(2024, 5, 1), "trade", "household"),
            (date(2024, 5, 1), None, "household", "trade"),
        ],
    )
