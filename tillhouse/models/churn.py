"""Predict the probability that a customer makes no purchase in the coming year.

The model is a logistic regression trained on the previous year. Features describe each customer's
purchase history at the start of that year, and the label is whether they churned during it.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    datediff,
    exp,
    explode,
    expr,
    lit,
    log1p,
    make_date,
    when,
)

from tillhouse.sources.inputs import AS_OF, read_clean
from tillhouse.sources.workspace import materialize

_FEATURE_COLUMNS = ("recency_days", "tenure_days", "buying_days")

# Just enough to keep the coefficients finite when the classes are perfectly separable.
_REGULARISATION = 1e-3


def churn_risk(silver: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return each customer's features and ``churn_risk`` at the start of the year before ``as_of``.

    ``churned`` is the actual outcome (no purchase in that year) and is held out from training.
    The risk is null if there were no customers a year earlier to train on.
    """
    year = as_of.year - 1
    features = materialize(_build_customer_features(silver, [year - 1, year]))
    risk = _fit_churn_model(features.where(col("year") == year - 1))
    scoring_df = features.where(col("year") == year)
    return scoring_df.select(
        "customer_name",
        *_FEATURE_COLUMNS,
        F.round(risk, 4).alias("churn_risk"),
        "churned"
    )


def _fit_churn_model(training_df: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over the feature columns."""
    features = [col("recency_days") / 365, *map(log1p, _FEATURE_COLUMNS)]
    examples = training_df.select(
        array_to_vector(array(features)).alias("features"),
        expr("double(churned) AS label"),
    )
    (churn_rate,) = examples.agg(avg("label")).first()
    if churn_rate in (None, 0, 1):
        return lit(churn_rate).cast("double")
    model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(examples)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_customer_features(silver: DataFrame, years: list[int]) -> DataFrame:
    """Build start-of-year features and the ``churned`` label per ``year`` and existing customer."""
    year_start = make_date("year", lit(1), lit(1))
    prior_order_date = when(col("order_date") < year_start, col("order_date"))
    return (
        silver.select("customer_name", "order_date")
        .distinct()
        .withColumn("year", explode(lit(years)))
        .groupBy("year", "customer_name")
        .agg(
            datediff(year_start, F.max(prior_order_date)).alias("recency_days"),
            datediff(year_start, F.min(prior_order_date)).alias("tenure_days"),
            count(prior_order_date).alias("buying_days"),
            bool_and(F.year("order_date") != col("year")).alias("churned"),
        )
        .where("buying_days > 0")
    )


def customer_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability for 2025 alongside the actual outcome."""
    return churn_risk(read_clean(spark, data_dir))
