"""Predict the sub-category of unclassified products from their names.

The classifier is naive Bayes over word counts, with each word weighted by how well it separates
labels: "skillet" gets a high weight, "deluxe" a low one. The model is a DataFrame joined to the
tokenised names, so there is no limit on vocabulary size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    length,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.sources.inputs import read_clean
from tillhouse.sources.workspace import materialize

# A word's label counts are smoothed as if it had also been seen on this many random products.
_SMOOTHING = 5


def most_frequent(counted: DataFrame, key: str, value: str) -> DataFrame:
    """Return the non-null value with the highest ``count`` per key, or null if there is none.

    Ties resolve to the smallest value.
    """
    candidate = when(col(value).isNotNull(), struct(-col("count"), value))
    return counted.groupBy(key).agg(F.min(candidate)[value].alias(value))


def get_product_labels(silver: DataFrame, label_col: str) -> DataFrame:
    """Return each product with its most frequent non-null ``label_col``, if any, as ``label``."""
    label_counts = silver.groupBy("product_name", col(label_col).alias("label")).count()
    return most_frequent(label_counts, "product_name", "label")


def _words(products: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return products.withColumn("word", explode(array_distinct(words)))


def classify_names(training: DataFrame, products: DataFrame) -> DataFrame:
    """Fit on the names and labels in ``training`` and add a ``predicted`` label to ``products``.

    Names with only out-of-vocabulary words fall back to the most frequent label.
    """
    label_counts = materialize(
        training.groupBy("label").agg(F.count("*").alias("label_count"))
    )
    most_frequent_label = F.min(struct(-col("label_count"), "label"))["label"]
    total, fallback = label_counts.agg(
        F.sum("label_count"), most_frequent_label
    ).first()

    # Purity is the probability that two products containing the word have the same label.
    by_word = Window.partitionBy("word")
    count = col("count")
    doc_freq = F.sum(count).over(by_word).cast("double")
    purity = (F.sum(count * (count - 1.0)).over(by_word) + 0.5) / (
        doc_freq * (doc_freq - 1) + 1
    )
    lift = log1p(count * lit(total) / (col("label_count") * _SMOOTHING))
    word_scores = materialize(
        _words(training)
        .groupBy("word", "label")
        .count()
        .transform(lookup, label_counts, ["label"])
        # Use integer scores so that the total does not depend on summation order.
        .select("word", "label", ceil(purity * lift * 1e6).alias("points"))
    )
    predictions = (
        _words(products.select("product_name"))
        .transform(lookup, word_scores, ["word"])
        .groupBy("product_name", "label")
        .agg(F.sum("points").alias("count"))
        .transform(most_frequent, "product_name", "label")
        .toDF("product_name", "predicted")
    )
    predicted = coalesce("predicted", lit(fallback))
    return products.join(predictions, "product_name", "left").withColumn(
        "predicted", predicted
    )


def predict_subcategories(silver: DataFrame) -> DataFrame:
    """Predict sub-categories for unlabelled products and a holdout of about 20% of the rest.

    The split is based on name length, so it is stable across reruns and as new data arrives.
    """
    products = materialize(get_product_labels(silver, "product_sub_category"))
    role = (
        when(isnull("label"), "unlabelled")
        .when(length("product_name") % 5 == 0, "test")
        .otherwise("train")
    )
    products = products.select("product_name", role.alias("role"), "label")
    return classify_names(
        products.where("role = 'train'"), products.where("role != 'train'")
    )


def subcategory_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sub-categories for unclassified products so their sales aren't grouped under null."""
    return predict_subcategories(read_clean(spark, data_dir))
