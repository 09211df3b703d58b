"""Tests that lookup joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from tests.building import collect_column, make_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tillhouse.analytics import baskets, orders
from tillhouse.models import identity, recommendations, subcategories
from tillhouse.operators import joins
from tillhouse.plans import incremental
from tillhouse.quality import rejects
from tillhouse.sources.workspace import materialize
from tillhouse.specs import sql_for


@pytest.fixture
def nothing_fits(monkeypatch, setting):
    """Lower the broadcast and salting thresholds so small tables use the large-table code path."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 4)
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def skewed_rows(spark):
    """Return a DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 200) END AS key"
    return spark.range(600, numPartitions=12).selectExpr(key_expr)


@pytest.mark.parametrize("max_hot_keys", [1, 100])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(
    spark, nothing_fits, monkeypatch, how, max_hot_keys
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    df = skewed_rows(spark)
    lookup_df = make_df(
        spark, key=["hot", "hot", "2", "unused", None], value=[1, 2, 3, 4, 5]
    )
    expected = df.join(lookup_df, "key", how).collect()
    assert_same_rows(joins.lookup(df, lookup_df, ["key"], how).collect(), expected)


@pytest.mark.parametrize("limit", [-1, 60])
def test_hybrid_lookup_matches_plain_join(spark, nothing_fits, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = skewed_rows(spark)
    lookup_df = make_df(
        spark, key=["hot", "hot", "2", "4", "unused", None], value=[1, 2, 3, 4, 5, 6]
    )
    joined_df = joins.hybrid_lookup(df, lookup_df, ["key"], uses=df.where("key != '4'"))
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key").collect())


def test_bloom_filter_excludes_most_rows_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 2)
    df = spark.range(500).selectExpr("int(nullif(id, 0)) AS key")
    split_dfs = joins.split_by_bloom_filter(
        df, make_df(spark, key=[7, 8, 499, 2**40]), ["key"]
    )
    unmatched_rows, candidate_rows = (split_df.collect() for split_df in split_dfs)
    assert_same_rows(unmatched_rows + candidate_rows, df.collect())
    assert {7, 8, 499} < {key for (key,) in candidate_rows} and len(candidate_rows) < 50


def test_hot_key_matches_across_integer_types(spark, nothing_fits):
    df = spark.range(60, numPartitions=6).selectExpr("int(7) AS key")
    assert joins.lookup(df, make_df(spark, key=[7, 2**40]), ["key"]).count() == 60


def test_hot_key_is_distributed_across_partitions(spark, nothing_fits, setting):
    with setting("spark.sql.adaptive.enabled", "false"):
        joined_df = joins.lookup(
            skewed_rows(spark), make_df(spark, key=["hot"]), ["key"]
        )
        partition_sizes = collect_column(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 200 and max(partition_sizes) <= 100


def test_hot_key_from_single_partition_is_distributed_without_column_collisions(
    spark, nothing_fits, setting
):
    df = spark.range(200, numPartitions=1).selectExpr(
        "'hot' AS key", "id AS _salt", "1 AS _key"
    )
    with setting("spark.sql.adaptive.enabled", "false"):
        joined_df = joins.lookup(df, make_df(spark, key=["hot"]), ["key"])
        partition_sizes = collect_column(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert (
        joined_df.columns == df.columns
        and sum(partition_sizes) == 200
        and max(partition_sizes) <= 100
    )


def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, monkeypatch, setting
):
    def is_broadcast(keys):
        joined_df = joins.lookup(skewed_rows(spark), make_df(spark, key=keys), ["key"])
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert is_broadcast(["short"]) and not is_broadcast(["long" * 300])


@pytest.mark.parametrize(("limit", "fits"), [(2**24, True), (100, False)])
def test_broadcast_check_skips_scan_when_stored_size_is_far_from_limit(
    spark, monkeypatch, limit, fits
):
    unreadable_df = materialize(spark.range(5000)).withColumn(
        "trap", raise_error("it was read")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    assert joins.fits_broadcast(unreadable_df) == fits


@pytest.mark.parametrize(
    "query",
    [
        baskets.product_families,
        incremental.silver_order_upsert,
        orders.trimmed_avg_ticket,
        rejects.ship_date_strict_gate,
    ],
)
def test_exact_queries_match_sql_without_broadcast(
    spark, awkward_tables, nothing_fits, query
):
    assert_matches_sql(
        query(spark, awkward_tables), awkward_tables, sql_for(query.__name__)
    )


@pytest.mark.parametrize(
    "query",
    [
        identity.customer_identity_resolution,
        recommendations.product_recommendations,
        subcategories.subcategory_from_name,
    ],
)
def test_model_results_are_unchanged_without_broadcast(
    spark, awkward_tables, request, query
):
    expected = query(spark, awkward_tables).collect()
    request.getfixturevalue("nothing_fits")
    assert_same_rows(query(spark, awkward_tables).collect(), expected)
