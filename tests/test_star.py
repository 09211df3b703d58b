"""Test star schema dimension lookups, including dimensions too large to broadcast."""

from posixpath import dirname

import pytest

from tests.building import make_delivery_line, make_line, make_raw_df, silver
from tests.comparing import assert_same_rows
from tests.scanning import file_scans
from tillhouse.operators import joins
from tillhouse.plans.star import DIMENSIONS, StarSchema
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table
from tillhouse.sources.workspace import materialize

KEYS = [f"{name}_key" for name in DIMENSIONS]


def shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = (plan.children().apply(n) for n in range(plan.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


def test_only_facts_with_infrequent_keys_are_shuffled(
    spark, lake, monkeypatch, setting
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 400)
    rare_rows = [
        make_line(customer_name=n, product_name=n, customer_segment=None)
        for n in "abcdefghijkl"
    ]
    silver_df = silver(spark, [make_line(product_category=None)] * 200 + rare_rows)
    star = StarSchema(lake)
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        star.load_history(silver_df)
        with setting("spark.sql.adaptive.enabled", "false"):
            result = star.read()
            rows = result.collect()
    common_columns = [name for name in result.columns if name in silver_df.columns]
    actual = [tuple(row[name] for name in common_columns) for row in rows]
    assert_same_rows(actual, silver_df.select(common_columns).collect())
    assert 0 < shuffled_rows(result._jdf.queryExecution().executedPlan()) < 100


@pytest.mark.parametrize(("limit", "joining_scans"), [(2**24, 1), (400, 2)])
def test_extracts_and_counts_dimension_members_in_one_scan(
    spark, lake, monkeypatch, limit, joining_scans
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    rows = [
        make_delivery_line(1, n, customer_name=name)
        for n, name in enumerate("aaabcdefghijkl")
    ]
    silver_df = materialize(silver(spark, rows))
    with file_scans(spark) as scans:
        facts = StarSchema(lake)._facts_of(silver_df, 1).collect()
    assert sorted(fact.customer_key for fact in facts) == [1, 1, *range(1, 13)]
    input_dir = dirname(silver_df.inputFiles()[0]).removeprefix("file://")
    assert sum(input_dir in scan for scan in scans) == 1 + joining_scans


def test_null_and_empty_members_get_ordered_surrogate_keys_after_failure(
    spark, lake, monkeypatch
):
    null_location = dict.fromkeys(DIMENSIONS["place"])
    empty_location = dict.fromkeys(DIMENSIONS["place"], "")
    null_row = make_line(
        order_id=None, customer_segment=None, product_category=None, **null_location
    )
    history_df = silver(spark, [make_line(), null_row, null_row])
    original_append = Table.append

    def fail_on_place_append(table, df):
        if "place_key" in df.columns:
            raise ConnectionError("made-up loss of the cluster")
        return original_append(table, df)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Table, "append", fail_on_place_append)
        StarSchema(lake).load_history(history_df)
    star = StarSchema(Lake(spark, lake.base))
    star.load_history(history_df)
    delivery_rows = [
        make_delivery_line(1, 1, **null_location),
        make_delivery_line(1, 2, customer_name="", **empty_location),
    ]
    star.load_deliveries(make_raw_df(spark, delivery_rows * 2), 2)

    expected = [(1, 1, 1, 1), (1, 1, 1, 1), (1, 2, 2, 2), (2, 2, 2, 1), (2, 3, 2, 3)]
    assert_same_rows(star.read().select("load_no", *KEYS).collect(), expected)
    assert [star.dimension(name).read().count() for name in DIMENSIONS] == [3, 2, 3]
