"""Tests that models beat their baselines on held-out data without data leakage."""

import math
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.building import collect_column, make_line, make_raw_df, silver
from tests.comparing import assert_same_rows, query_silver
from tillhouse.models import (
    churn,
    forecast,
    profit,
    recommendations,
    segments,
    subcategories,
)
from tillhouse.sources.inputs import read_bronze
from tillhouse.specs import sql_for


@pytest.mark.parametrize(
    ("tables", "ratio"), [("medium_tables", 1.1), ("large_tables", 0.85)]
)
def test_forecast_error_against_seasonal_naive_baseline(spark, request, tables, ratio):
    data_dir = request.getfixturevalue(tables)
    rows = forecast.monthly_sales_forecast(spark, data_dir).collect()
    sql = "SELECT product_category, year, month, round(sum(sales), 2) FROM silver GROUP BY ALL"
    sales = {row[:3]: row[3] for row in query_silver(data_dir, sql)}
    categories = {
        name for name, year, _ in sales if name is not None and 2021 <= year <= 2024
    }
    expected = [
        (
            name,
            month,
            sales.get((name, 2025, month), 0.0),
            sales.get((name, 2024, month), 0.0),
        )
        for name in categories
        for month in range(1, 13)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    error = sum(abs(row.forecast_sales - row.actual_sales) for row in rows)
    assert error <= ratio * sum(
        abs(row.last_year_sales - row.actual_sales) for row in rows
    )


def test_forecast_ignores_future_data_and_infinite_sales(spark):
    past_lines = [
        make_line(order_date="2023-03-01"),
        make_line(),
        make_line(sales="Infinity", product_category="Odd"),
    ]
    future_lines = [make_line(order_date="2025-03-01", sales="5000")]
    without_future, with_future = (
        forecast.forecast_next_year(silver(spark, rows)).drop("actual_sales").collect()
        for rows in (past_lines, past_lines + future_lines)
    )
    assert_same_rows(without_future, with_future)
    assert len(without_future) == 24
    assert {row[:2]: row[-1] for row in without_future if row[-1]} == {
        ("Home", 3): 20.0
    }


def test_profit_imputation_beats_average_margin_baseline(spark, medium_tables):
    rows = profit.profit_imputation(spark, medium_tables).collect()
    has_profit = "isfinite(try_cast(source.profit AS DOUBLE)) IS TRUE"
    is_training = f"{has_profit} AND year < 2025"
    expected = query_silver(
        medium_tables,
        f"""SELECT order_id, order_date, product_name, sales, if({has_profit}, 'test', 'missing'),
            if({has_profit}, profit, NULL)
        FROM with_losses WHERE isfinite(sales) AND NOT ({is_training})""",
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    sql = f"SELECT sum(profit) / sum(sales) FROM with_losses WHERE {is_training}"
    ((margin,),) = query_silver(medium_tables, sql)
    test_rows = [row for row in rows if row.role == "test"]
    error = sum(abs(row.predicted_profit - row.known_profit) for row in test_rows)
    assert error <= 0.6 * sum(
        abs(row.sales * margin - row.known_profit) for row in test_rows
    )


def test_held_out_profits_do_not_affect_predictions(spark, awkward_tables):
    def collect_predictions(df):
        return profit.estimate_profit(df).select("sales", "predicted_profit").collect()

    outliers = [
        make_line(shipping_cost="Infinity"),
        make_line(product_base_margin="Infinity", profit="1e30"),
    ]
    bronze_df = read_bronze(spark, awkward_tables).union(make_raw_df(spark, outliers))
    altered_profit = expr(
        "if(order_date LIKE '2025%' AND profit = '1.10', '900', profit)"
    )
    original = collect_predictions(bronze_df)
    assert all(math.isfinite(row.predicted_profit) for row in original)
    assert_same_rows(
        collect_predictions(bronze_df.withColumn("profit", altered_profit)), original
    )


@pytest.mark.parametrize(
    ("tables", "accuracy"), [("medium_tables", 0.5), ("large_tables", 0.75)]
)
def test_subcategory_accuracy_on_held_out_products(spark, request, tables, accuracy):
    data_dir = request.getfixturevalue(tables)
    rows = subcategories.subcategory_from_name(spark, data_dir).collect()
    labels = query_silver(
        data_dir,
        """SELECT product_name, first(label ORDER BY label IS NULL, n DESC, label)
        FROM (SELECT product_name, product_sub_category AS label, count(*) AS n
              FROM silver GROUP BY ALL)
        GROUP BY product_name""",
    )
    expected = [
        (name, label) for name, label in labels if label is None or len(name) % 5 == 0
    ]
    assert_same_rows([(row.product_name, row.label) for row in rows], expected)
    assert (
        np.mean([row.predicted == row.label for row in rows if row.role == "test"])
        >= accuracy
    )


def test_subcategory_predictions_use_only_training_labels(spark):
    label_by_product = {
        "Iron Skillet": "Cookware",
        "Tin Skillet": "Cookware",
        "Hemp Rope": "Fitness",
        "Nylon Rope": "Held out",
        "Gold SKILLET": None,
        "★": None,
    }
    rows = [
        make_line(product_name=name, product_sub_category=label)
        for name, label in label_by_product.items()
    ]
    lines_df = silver(spark, rows)
    assert_same_rows(
        subcategories.predict_subcategories(lines_df).drop("label").collect(),
        [
            ("Nylon Rope", "test", "Fitness"),
            ("Gold SKILLET", "unlabelled", "Cookware"),
            ("★", "unlabelled", "Cookware"),
        ],
    )
    unlabelled_df = lines_df.where("product_sub_category IS NULL")
    assert collect_column(
        subcategories.predict_subcategories(unlabelled_df), "predicted"
    ) == [None, None]


@pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
def test_clustering_converges_with_low_inertia(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = segments.customer_clusters(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], query_silver(data_dir, sql_for("customer_activity"))
    )
    features = np.log1p([row[1:4] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert ((features - centroids[clusters]) ** 2).sum() <= 0.35 * (features**2).sum()
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.95


@pytest.mark.parametrize("sales", [["5", "5"], ["5", "9"], ["5", "9", "Infinity"]])
def test_fewer_customers_than_clusters(spark, sales):
    lines_df = silver(
        spark, [make_line(customer_name=str(n), sales=s) for n, s in enumerate(sales)]
    )
    clusters = collect_column(segments.cluster_customers(lines_df), "cluster")
    assert len(clusters) == len(sales) and set(clusters) <= set(range(5))


@pytest.mark.parametrize(
    ("tables", "gain"), [("medium_tables", 1.1), ("awkward_tables", 0)]
)
def test_recommendations_are_unpurchased_complete_and_beat_popularity_baseline(
    spark, request, tables, gain
):
    data_dir = request.getfixturevalue(tables)
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    sql = "SELECT DISTINCT customer_name, product_name, year < 2025 FROM silver"
    for customer, product, is_history in query_silver(data_dir, sql):
        (past_purchases if is_history else future_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommended = defaultdict(list)
    for row in sorted(
        recommendations.product_recommendations(spark, data_dir).collect()
    ):
        recommended[row.customer_name].append(row.product_name)
        assert row.ranking == len(recommended[row.customer_name])
        assert row.hit == (row.product_name in future_purchases[row.customer_name])
    assert set(recommended) <= set(past_purchases)
    hits = baseline_hits = 0
    for customer, products in past_purchases.items():
        baseline = set(
            islice(
                (product for product in popular_products if product not in products), 5
            )
        )
        assert (
            len(recommended[customer])
            == len(set(recommended[customer]))
            == len(baseline)
        )
        assert set(recommended[customer]) <= buyer_counts.keys() - products
        hits += len(future_purchases[customer].intersection(recommended[customer]))
        baseline_hits += len(future_purchases[customer] & baseline)
    assert hits >= gain * baseline_hits


def test_recommends_remaining_product_when_customer_purchased_all_others(spark):
    rows = [
        make_line(customer_name="Walk-in Customer", product_name=f"P{n}")
        for n in range(2500)
    ]
    rows += [
        make_line(product_name="Zither"),
        make_line(product_name="Future", order_date="2025-06-01"),
    ]
    recommendations_df = recommendations.backtest_recommendations(silver(spark, rows))
    assert collect_column(
        recommendations_df.where("customer_name LIKE 'Walk%'"), "product_name"
    ) == ["Zither"]


def test_churn_risk_beats_base_rate_on_held_out_year(spark, medium_tables):
    rows = churn.customer_churn_risk(spark, medium_tables).collect()
    expected = query_silver(
        medium_tables,
        """SELECT customer_name,
            DATE '2025-01-01' - max(order_date) FILTER (year < 2025),
            DATE '2025-01-01' - min(order_date),
            count(DISTINCT order_date) FILTER (year < 2025),
            NOT bool_or(year = 2025)
        FROM silver GROUP BY customer_name HAVING min(year) < 2025""",
    )
    assert_same_rows([(*row[:4], row.churned) for row in rows], expected)
    risk, churned = np.array([(row.churn_risk, row.churned) for row in rows]).T
    assert np.mean((risk - churned) ** 2) <= 0.9 * churned.var()


def test_churn_risk_ignores_held_out_year(spark):
    def predict_risks(*order_dates_per_customer):
        rows = [
            make_line(
                customer_name=str(customer),
                order_date=order_date,
                order_id=None,
                sales="Infinity",
            )
            for customer, order_dates in enumerate(order_dates_per_customer)
            for order_date in order_dates
        ]
        return collect_column(
            churn.churn_risk(silver(spark, rows)).orderBy("customer_name"), "churn_risk"
        )

    retained_dates = ["2023-06-01", "2023-12-01", "2024-12-01"]
    churned_dates = ["2021-01-01"]
    original_risks = predict_risks(retained_dates, churned_dates)
    assert original_risks[0] < 0.5 < original_risks[1]
    assert (
        predict_risks(retained_dates, [*churned_dates, "2025-02-01"], ["2025-03-01"])
        == original_risks
    )
    assert predict_risks(churned_dates) == [1.0] and predict_risks(["2024-01-01"]) == [
        None
    ]
