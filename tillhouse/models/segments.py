"""Customer segmentation by purchase behaviour (RFM), for comparison with the declared segment."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, lit, log1p, nanvl, stddev_pop, struct

from tillhouse.analytics.customers import customer_activity
from tillhouse.sources.inputs import AS_OF, read_clean
from tillhouse.sources.workspace import materialize

_RFM_COLUMNS = ("recency_days", "orders", "sales")

# K-means converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02


def cluster_customers(
    silver: DataFrame, as_of: date = AS_OF, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's recency, orders and sales with a zero-based k-means ``cluster``.

    The features are log-transformed and standardised so that none dominates the distance.
    """
    customers = materialize(customer_activity(silver, as_of))
    log_cols = [log1p(name) for name in _RFM_COLUMNS]
    stats = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    z_scores = [
        (col - mean) / stddev for col, (mean, stddev) in zip(log_cols, stats) if stddev
    ]
    if not z_scores:
        return customers.withColumn("cluster", lit(0))

    feature_cols = [nanvl(value, lit(0.0)) for value in z_scores]
    features = customers.withColumn("features", array_to_vector(array(feature_cols)))
    kmeans = KMeans(
        k=n_clusters, seed=seed, tol=_TOLERANCE, maxIter=100, predictionCol="cluster"
    )
    return kmeans.fit(features).transform(features).drop("features")


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and sales."""
    return cluster_customers(read_clean(spark, data_dir))
