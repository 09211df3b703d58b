"""Tests that monetary totals are summed exactly and rounded half up only once."""

import math
import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.building import make_df
from tillhouse.functions.money import mean_dollars, sum_dollars, sum_cents

TOTAL_CASES = [
    ([1.005], 1.01),
    ([-1.005], -1.01),
    ([0.335, 0.335, 0.335], 1.01),
    ([0.004, 0.004], 0.01),
    ([0.004], 0.0),
    ([0.1, 0.2, None], 0.3),
    ([1.0, math.inf], math.inf),
    ([1e20, 1e20], 2e20),
    ([None], None),
]


def test_fractional_cents_are_summed_before_rounding(spark):
    case_ids, amounts = zip(
        *((n, x) for n, (values, _) in enumerate(TOTAL_CASES) for x in values)
    )
    totals_df = (
        make_df(spark, id=case_ids, amount=amounts)
        .groupBy("id")
        .agg(sum_dollars("amount"))
    )
    assert dict(totals_df.collect()) == {
        n: total for n, (_, total) in enumerate(TOTAL_CASES)
    }


def test_totals_do_not_accumulate_floating_point_error(spark):
    amounts = [Decimal("20000000000000.00")] + [Decimal("0.01")] * 5000
    for num_partitions in (1, 5):
        df = make_df(spark, amount=list(map(float, amounts))).repartition(
            num_partitions
        )
        exact_sum, naive_sum = df.agg(
            sum_dollars("amount"), F.round(F.sum("amount"), 2)
        ).first()
        assert exact_sum == float(sum(amounts)) != naive_sum
        random.Random(num_partitions).shuffle(amounts)


def test_mean_rounds_half_up_and_is_null_for_empty_input(spark):
    df = make_df(spark, amount=[1.00, 1.01])
    mean_expr = mean_dollars(sum_cents("amount"), count("*"))
    assert df.agg(mean_expr).first()[0] == 1.01
    assert df.limit(0).agg(mean_expr).first()[0] is None
