"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.comparing import assert_same_rows, query_silver
from tillhouse.analytics import approximate
from tillhouse.sources.inputs import read_clean


@pytest.fixture(params=["large_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query_silver(
        data_dir,
        """SELECT ['month', 'year', 'total'][1 + bit_count(grouping(year, month))], year, month,
            count(*), count(DISTINCT customer_name), count(DISTINCT order_id)
        FROM silver GROUP BY ROLLUP (year, month)""",
    )
    estimates = {
        r[:4]: r[4:]
        for r in approximate.approx_distinct_kpis(spark, data_dir).collect()
    }
    assert set(estimates) == {row[:4] for row in exact}
    for row in exact:
        assert estimates[row[:4]] == pytest.approx(row[4:], rel=0.05, abs=2)


def test_duplicates_and_row_order_do_not_affect_estimates(spark, large_tables):
    def collect_estimates(df):
        sketches_df = approximate.monthly_sketches(df)
        return approximate.estimate_from_sketches(sketches_df).drop("lines").collect()

    lines_df = read_clean(spark, large_tables)
    assert_same_rows(
        collect_estimates(lines_df.union(lines_df).repartition(7)),
        collect_estimates(lines_df),
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT year, product_category, list(sales ORDER BY sales) FROM silver GROUP BY ALL"
    groups = {
        (year, category): sales for year, category, sales in query_silver(data_dir, sql)
    }
    result = approximate.approx_ticket_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.lines for row in result} == {
        key: len(v) for key, v in groups.items()
    }
    for row in result:
        sales = groups[row[:2]]
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert estimate in sales
            assert bisect_left(sales, estimate) / len(sales) <= quantile + 0.005
            assert bisect_right(sales, estimate) / len(sales) >= quantile - 0.005


def test_best_sellers_include_all_heavy_hitters_and_no_low_volume_products(
    spark, data_dir
):
    exact = query_silver(
        data_dir,
        """SELECT year, product_name, sum(order_quantity),
            sum(sum(order_quantity)) OVER (PARTITION BY year)
        FROM silver GROUP BY year, product_name""",
    )
    heavy_hitters = {
        row[:2]: row
        for row in approximate.approx_best_sellers(spark, data_dir).collect()
    }
    for year, product, units, year_units in exact:
        if row := heavy_hitters.pop((year, product), None):
            assert row.year_units == year_units and units >= 0.004 * year_units
            assert abs(row.estimated_units - units) <= 0.001 * year_units
        else:
            assert units < 0.005 * year_units
    assert not heavy_hitters


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(200_000, numPartitions=70).selectExpr(
        "2024 AS year",
        "string(if(id % 50 = 0, -(id % 3) - 1, id)) AS product_name",
        "int(if(id = 7, 9000, 1 + id % 7)) AS order_quantity",
    )
    units = Counter()
    for row_id in range(200_000):
        product = str(-(row_id % 3) - 1 if row_id % 50 == 0 else row_id)
        units[product] += 9000 if row_id == 7 else 1 + row_id % 7
    heavy_hitters = approximate.heavy_sellers(lines_df).collect()
    assert {row.product_name for row in heavy_hitters} == {"-1", "-2", "-3", "7"}
    for row in heavy_hitters:
        assert row.year_units == units.total() and isinstance(row.estimated_units, int)
        assert (
            0 <= units[row.product_name] - row.estimated_units <= units.total() / 2000
        )


def test_samples_complete_orders_at_ten_percent_per_year(spark, data_dir):
    orders = query_silver(
        data_dir,
        """SELECT order_id, min(order_date), count(*), round(sum(sales), 2)
        FROM silver WHERE order_id IS NOT NULL GROUP BY order_id""",
    )
    sample = approximate.silver_order_sample(spark, data_dir).collect()
    sampled_ids = {row.order_id for row in sample}
    assert_same_rows(sample, [order for order in orders if order[0] in sampled_ids])
    sampled_per_year = Counter(row.order_date.year for row in sample)
    for year, count in Counter(order[1].year for order in orders).items():
        assert abs(sampled_per_year[year] - count / 10) <= 1.5 * math.sqrt(count) + 2

    single_year_df = read_clean(spark, data_dir).where("year = 2024").repartition(5)
    resampled_ids = {
        row.order_id for row in approximate.sample_orders(single_year_df).collect()
    }
    assert resampled_ids == sampled_ids & {
        row.order_id for row in single_year_df.select("order_id").collect()
    }
