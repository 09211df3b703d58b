"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from tillhouse.catalog import all_queries
from tillhouse.plans import gold
from tillhouse.sources.inputs import read_clean

QUERIES = all_queries()

# Maximum number of shuffles allowed for each query that runs as a single plan.
SHUFFLE_COUNTS = {
    "bronze_column_profile": 2,
    "cast_profile": 1,
    "reject_counts": 1,
    "silver_date_formats": 1,
    "repeated_lines_report": 1,
    "label_variants": 2,
    "snapshot_change_capture": 2,
    "geo_rollup": 4,
    "monthly_growth": 2,
    "product_rolling_sales": 2,
    "top_products_per_city": 3,
    "best_seller_streaks": 3,
    "loss_lines_impact": 1,
    "discount_band_margin": 1,
    "shipping_lead_time": 2,
    "customer_cohorts": 4,
    "approx_ticket_quantiles": 1,
    "line_amount_audit": 0,
    "arrival_delays": 2,
    "month_restatements": 2,
    "sales_bridge": 3,
    "customer_segment_history": 2,
}


def get_final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def unabridged_plans(setting):
    with setting("spark.sql.maxMetadataStringLength", "5000"):
        with setting("spark.sql.debug.maxToStringFields", "500"):
            yield


def test_cleaning_has_no_shuffle_and_casts_each_column_once(spark, awkward_tables):
    plan = get_final_plan(read_clean(spark, awkward_tables))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(customer_name), IsNotNull(product_name)]" in plan
    cast_columns = re.findall(r"try_cast\((\w+)#", plan)
    assert len(cast_columns) == len(set(cast_columns)) == 11


def test_report_on_raw_lines_prunes_unvalidated_columns(spark, awkward_tables):
    plan = get_final_plan(gold.STATE.compute(read_clean(spark, awkward_tables)))
    assert not re.search("notes|ship_date|customer_age|city", plan)


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_has_one_scan_bounded_shuffles_and_no_python_udfs(
    spark, awkward_tables, name
):
    plan = get_final_plan(QUERIES[name](spark, awkward_tables))
    assert plan.count("FileScan") == 1
    assert len(re.findall("- Exchange ", plan)) <= SHUFFLE_COUNTS[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
