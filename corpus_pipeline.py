"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one. Its result is materialized as Parquet in
the shared directory, so losing an executor only reruns tasks from the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from tillhouse.llm import (
    jaccard,
    language,
    packing,
    quality_model,
    queries,
    secret_scan,
)
from tillhouse.llm.columns import use_small_batches
from tillhouse.session import build_session
from tillhouse.sources.inputs import read_input
from tillhouse.sources.workspace import materialize

# Keep a document if its top language is at least as likely as all the others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a classifier trained on ``labels``."""
    use_small_batches(spark)
    model = quality_model.train_quality_model(docs, read_input(spark, sf_dir, "labels"))
    scored_df = quality_model.score_quality(_nest_documents(docs), model)
    return scored_df.where(col("score") >= queries.MIN_QUALITY).select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    If no document has a language label, there is no training data and all documents are kept.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs
    scored_df = language.identify_languages(_nest_documents(docs), model)
    return scored_df.where(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id. Texts with no words are kept."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept, including null texts."""
    redacted_df = secret_scan.redact_secrets(docs, queries.build_corpus_scanner(docs))
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into segments of 2048-token sequences. Null text is treated as empty."""
    return packing.pack(docs, queries.load_standard_codec())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct alongside ``text`` so model output cannot overwrite its columns."""
    return docs.select(struct("*").alias("document"), "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
