"""Test that rollups compute exact distinct counts without duplicating each value per grain."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping_id

from tests.building import make_line, silver
from tests.comparing import assert_same_rows
from tillhouse.analytics.drilldown import CUBE_DIMENSIONS, cube, place_rollup
from tillhouse.operators.rollups import rollup_with_distinct


@pytest.fixture
def lines(spark):
    choices = {
        "order_id": [None, *"123456789"],
        "order_date": ["2023-01-01", "2024-01-01"],
        "customer_name": [*"aaaaaabcdefghijk", ""],
        "sales": ["0.10", "7.25"],
    }
    dimensions = ("product_category", "customer_segment", "region", "state", "city")
    choices |= dict.fromkeys(dimensions, [None, "", "x"])
    rng = random.Random(0)
    rows = [
        make_line(**{name: rng.choice(c) for name, c in choices.items()})
        for _ in range(200)
    ]
    return silver(spark, rows)


def get_aggregation_keys(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    key_lists = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
    assert key_lists
    return [set(re.findall(r"(\w+)#", keys)) for keys in key_lists]


def test_cube_does_not_duplicate_customers_per_grain(lines):
    result = cube(lines)
    expected = lines.cube(*CUBE_DIMENSIONS).agg(
        grouping_id(),
        count("*"),
        F.round(F.sum("sales"), 2),
        count_distinct("customer_name"),
    )
    actual = result.select(*CUBE_DIMENSIONS, "grain", "lines", "sales", "customers")
    assert_same_rows(actual.collect(), expected.collect())
    assert not any(
        {"customer_name", "grain"} <= keys for keys in get_aggregation_keys(result)
    )


def test_place_rollup_does_not_duplicate_orders_per_level(lines):
    result = place_rollup(lines)
    geo_cols = ("region", "state", "city")
    expected = lines.rollup(*geo_cols).agg(
        F.round(F.sum("sales"), 2), count_distinct("order_id")
    )
    assert_same_rows(
        result.select(*geo_cols, "sales", "orders").collect(), expected.collect()
    )
    order_groupings = [
        keys for keys in get_aggregation_keys(result) if "order_id" in keys
    ]
    assert all(keys == {"order_id", *geo_cols} for keys in order_groupings)


def shuffled_bytes(plan):
    metric = plan.metrics().get("shuffleBytesWritten")
    children = (plan.children().apply(n) for n in range(plan.children().size()))
    return ([metric.get().value()] if metric.isDefined() else []) + sum(
        map(shuffled_bytes, children), []
    )


def test_customer_shuffle_excludes_measures(spark, setting):
    def measure_shuffle_bytes(amount_expr):
        customers_df = spark.range(20_000, numPartitions=2).selectExpr(
            "string(id) AS customer_name",
            "'North' AS region",
            "2024 AS year",
            f"int({amount_expr}) AS order_quantity",
            f"{amount_expr} / 100 AS sales",
            f"{amount_expr} / 25 AS profit",
        )
        with setting("spark.sql.adaptive.enabled", "false"):
            result = cube(customers_df, ["year", "region"])
            assert {(row.lines, row.customers) for row in result.collect()} == {
                (20_000, 20_000)
            }
        _, customer_shuffle_bytes, _ = shuffled_bytes(
            result._jdf.queryExecution().executedPlan()
        )
        return customer_shuffle_bytes

    assert measure_shuffle_bytes(
        "pmod(hash(id), 999983)"
    ) < 1.05 * measure_shuffle_bytes("100")


@pytest.mark.parametrize("kept", ["true", "order_id IS NULL", "false"])
def test_rollup_sums_each_null_key_and_duplicate_row_once(lines, kept):
    duplicated_df = lines.union(lines).where(kept)
    grains = {0: ["region", "city"], 1: ["region"], 2: ["city"], 3: []}
    result = rollup_with_distinct(duplicated_df, grains, counted="order_id")
    expected = duplicated_df.cube("region", "city").agg(
        grouping_id(), count("*"), F.sum("order_quantity"), count_distinct("order_id")
    )
    actual = result.select("region", "city", "grain", "lines", "quantity", "distinct")
    assert_same_rows(actual.collect(), expected.collect())
