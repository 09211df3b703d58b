"""Least squares with a few features, from one aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

# Coefficients are cut to this many decimals, beyond which they vary with the order of summation.
_DECIMALS = 8


def fit_linear(
    rows: DataFrame, features: Sequence[str], target: str
) -> dict[str, float]:
    """The coefficient of each feature column in the best linear fit of a target column.

    The cluster adds up the products of all columns, and only that small matrix is solved locally.
    Features that are constant or repeat each other, and an empty table, are no error.
    """
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    products = rows.selectExpr(
        [f"sum({columns[i]} * {columns[j]})" for i, j in pairs]
    ).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, products):
        moments[i, j] = moments[j, i] = total or 0.0
    solution, *_ = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-10)
    return dict(zip(features, solution.round(_DECIMALS).tolist()))
