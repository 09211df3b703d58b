"""Tests for the basket queries on skewed data with several very large, overlapping orders."""

import random

import pytest

from tests.awkward import write_tables
from tests.building import arrow, make_line
from tests.comparing import assert_matches_sql
from tillhouse.analytics import baskets
from tillhouse.specs import sql_for


@pytest.fixture(scope="module")
def lopsided_tables(tmp_path_factory):
    """Write skewed data with 900 products, each in two of four large orders and a few small ones."""
    rng = random.Random(0)
    orders = [[n for n in range(900) if n % 4 in (i, (i + 1) % 4)] for i in range(4)]
    orders[0] += [2, 6, 10]
    orders += [[n, (n + 4) % 900] for n in range(0, 900, 3)]
    orders += [[n] for n in range(900)] + [rng.sample(range(24), 4) for _ in range(150)]
    rows = [
        make_line(order_id=str(order_id), product_name=f"product {item}")
        for order_id, items in enumerate(orders)
        for item in items
    ]
    return write_tables(
        tmp_path_factory.mktemp("lopsided"), {"bronze_lines": arrow(rows)}
    )


@pytest.mark.parametrize(
    "query", [baskets.basket_pairs, baskets.frequent_baskets, baskets.product_families]
)
def test_results_match_brute_force_sql(spark, lopsided_tables, query):
    assert_matches_sql(
        query(spark, lopsided_tables), lopsided_tables, sql_for(query.__name__)
    )
