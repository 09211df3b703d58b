"""Queries that run the operators with production settings on a data directory's text tables.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) and ``pages``
(page_id, url). Each query processes the full table and returns digests in place of large values.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillhouse.llm import bpe, quality_rules, secret_scan, urls
from tillhouse.llm.guessing import GuessModel
from tillhouse.llm.jaccard import jaccard_join
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.packing import pack
from tillhouse.llm.quality_model import score_quality, train_quality_model
from tillhouse.llm.text_measures import with_measures
from tillhouse.sources.inputs import read_input

MIN_QUALITY = 0.3

URL_RULES = (
    (urls.ALLOW, "com/"),
    (urls.BLOCK, "example.com/en/"),
    (urls.ALLOW, "www.example.com/en/"),
    (urls.BLOCK, "net/es/"),
    (urls.BLOCK, "net/fr/"),
)

_REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def load_standard_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the 50k byte-level tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.BytePairCodec.from_file(os.path.join(directory, "byte_bpe_50k.json"))


def build_corpus_scanner(documents: DataFrame) -> secret_scan.SecretScanner:
    """Build a secret scanner that treats the corpus's frequent words as easy to guess."""
    return secret_scan.SecretScanner(
        GuessModel(secret_scan.get_frequent_words(documents))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-pattern counts and digest.

    A base-pattern span covers the full regex match, so an assignment includes its keyword.
    """
    documents = read_input(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        kind, start = span["kind"], span["match_start"]
        rank = array_position(lit(list(secret_scan.KINDS)), kind)
        formatted = concat_ws(":", kind, start, span["end"])
        return struct(
            start.alias("start"), rank.alias("rank"), formatted.alias("written")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            sort_array(transform(spans, to_sortable_entry))["written"], ","
        )

    base_patterns = secret_scan.BASE_PATTERNS
    return secret_scan.find_secrets(documents, build_corpus_scanner(documents)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_patterns
        ),
        sha2(format_spans(filter_by_kind(*base_patterns)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_min("secrets.log10_guesses").alias("least_log10_guesses"),
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_join(
        read_input(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``, allowing URLs that match no rule."""
    pages = read_input(spark, data_dir, "pages")
    return urls.apply_url_rules(
        pages, urls.build_rule_table(spark, URL_RULES), literal_hosts=True
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    pieces = pack(
        read_input(spark, data_dir, "documents"), load_standard_codec(tokenizer_dir)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` fold from training."""
    documents = read_input(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = train_language_model(documents.where("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    codec = load_standard_codec(tokenizer_dir)
    encoded = bpe.encode(read_input(spark, data_dir, "documents"), codec).select(
        "doc_id", "ids"
    )
    return bpe.decode(encoded, codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main measures and whether it passes the standard quality rules.

    ``base_failed`` flags documents that are too short or consist mostly of repeated phrases.
    """
    documents = read_input(spark, data_dir, "documents")
    known = _REPORTED_MEASURES
    cascade = quality_rules.plan_cascade(documents, known=known)
    evaluated = quality_rules.apply_cascade(
        with_measures(documents, known), cascade, known=known
    )
    length_rule = quality_rules.TOO_SHORT
    repetition_rule = quality_rules.REPEATED_PHRASES
    base_failed = length_rule.broken("text", known) | repetition_rule.broken(
        "text", known
    )
    return evaluated.select("doc_id", *known, base_failed.alias("base_failed"), "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the 20% ``held_out`` fold's labels from training."""
    documents = read_input(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = train_quality_model(
        documents, read_input(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
