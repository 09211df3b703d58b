"""Impute missing order line profit, which cleaning would otherwise fill with zero.

Profit is modelled as sales minus the cost of goods and a share of shipping, where the cost of goods
is list value minus base margin. A linear regression fits the coefficient of each term. All terms
are normalised by sales so that a few large lines do not dominate the fit.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from tillhouse.functions.money import is_finite
from tillhouse.operators.cleaning import KEEP_LOSSES_POLICY, clean_lines
from tillhouse.operators.regression import fit_linear
from tillhouse.sources.inputs import read_bronze

TRAIN_BEFORE = date(2025, 1, 1)

# Amounts above this multiple of a line's sales are treated as implausible.
_PLAUSIBILITY_LIMIT = 4

_HELPER_EXPRESSIONS = {
    "_scale": "sales + 1",
    "_has_margin": "product_base_margin > 0 AND product_base_margin <= 1",
    "_list_value": (
        f"if(order_quantity * unit_price BETWEEN sales / {_PLAUSIBILITY_LIMIT} AND sales * {_PLAUSIBILITY_LIMIT},"
        " order_quantity * unit_price, sales / (1 - discount))"
    ),
}
_FEATURES = {
    "_fixed": "1 / _scale",
    "_sales": "sales / _scale",
    "_goods": "_list_value / _scale",
    "_margin": "if(_has_margin, product_base_margin, 0) * _list_value / _scale",
    "_usual_margin": "if(_has_margin, 0, 1) * _list_value / _scale",
    "_shipping": f"least(shipping_cost / _scale, {_PLAUSIBILITY_LIMIT})",
}


def estimate_profit(bronze: DataFrame, train_before: date = TRAIN_BEFORE) -> DataFrame:
    """Return cleaned lines with ``known_profit`` and ``predicted_profit``.

    Loss-making lines are kept, and lines with non-finite sales are dropped. ``role`` is "missing"
    if profit is unknown, "train" for lines before ``train_before``, and "test" for the remaining
    lines, which are held out for evaluation.
    """
    with_known_profit = bronze.withColumn(
        "known_profit", col("profit").try_cast("double")
    )
    role = (
        when(isnull("known_profit"), "missing")
        .when(col("order_date") < lit(train_before), "train")
        .otherwise("test")
    )
    lines = (
        clean_lines(with_known_profit, KEEP_LOSSES_POLICY)
        .where(is_finite("sales"))
        .withColumn(
            "known_profit", when(is_finite("known_profit"), col("known_profit"))
        )
        .withColumn("role", role)
    )
    features = lines
    for expressions in (_HELPER_EXPRESSIONS, _FEATURES):
        features = features.withColumns(
            {name: expr(sql) for name, sql in expressions.items()}
        )

    target = expr(
        f"greatest(least(known_profit / _scale, {_PLAUSIBILITY_LIMIT}), -{_PLAUSIBILITY_LIMIT})"
    )
    training = features.where("role = 'train'").withColumn("_target", target)
    weights = fit_linear(training, list(_FEATURES), "_target")
    predicted = col("_scale") * sum(
        col(name) * weight for name, weight in weights.items()
    )
    predictions = features.withColumn("predicted_profit", F.round(predicted, 2))
    return predictions.drop(*_HELPER_EXPRESSIONS, *_FEATURES)


def profit_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict profit for lines where it is missing and for the held-out test lines."""
    return (
        estimate_profit(read_bronze(spark, data_dir))
        .where("role != 'train'")
        .select(
            "order_id",
            "order_date",
            "product_name",
            "sales",
            "role",
            "known_profit",
            "predicted_profit",
        )
    )
