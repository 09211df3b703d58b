"""Tests for each corpus pipeline stage. The documents and the secret token are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    generate_low_quality_text,
    generate_prose,
    apply_word_edits,
)
from tillhouse.sources.workspace import materialize

TOKEN = "7be04c1d93fa5582e6c07d1b4a98f3e2"
COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
    "score": pa.string(),
}
CLEAN, JUNK = set(range(90)), set(range(90, 120))
COPY, NEAR_COPY, LEAKY, UNLABELLED, LONG, NULL, EMPTY, DIGITS = range(200, 208)


def write_tables(data_dir, docs):
    rows = [
        dict(zip(COLUMNS, (doc_id, text, lang, None, text and len(text) or 0, "own")))
        for doc_id, text, lang in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(COLUMNS)), data_dir / "documents.parquet"
    )
    labelled_ids = sorted(CLEAN | JUNK)
    labels = {
        "doc_id": labelled_ids,
        "quality": [int(doc_id in CLEAN) for doc_id in labelled_ids],
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    langs = list(SYLLABLES)
    docs = [
        (n, generate_prose(n, 150 + n, langs[n % 3]), langs[n % 3])
        for n in sorted(CLEAN)
    ]
    docs += [(n, generate_low_quality_text(n, 150), "aa") for n in JUNK]
    docs += [
        docs[2],
        (COPY, docs[0][1], "aa"),
        (NEAR_COPY, apply_word_edits(docs[1][1], 5, 2), "bb"),
        (
            LEAKY,
            f"{generate_prose(500, 200)} token={TOKEN} {generate_prose(501, 200)}",
            "aa",
        ),
        (UNLABELLED, generate_prose(502, 200, "cc"), None),
        (LONG, generate_prose(503, 40_000), "aa"),
        (None, generate_prose(504, 200), "aa"),
        (NULL, None, None),
        (EMPTY, "", "aa"),
        (DIGITS, "12 34 56", "aa"),
    ]
    return write_tables(tmp_path_factory.mktemp("corpus"), docs)


def run_stage(spark, stage, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = materialize(stage(spark, docs_df, data_dir))
    assert result_df.dtypes == docs_df.dtypes
    return docs_df.collect(), result_df.collect()


def get_dropped_ids(before, after):
    assert set(after) <= set(before)
    return {row.doc_id for row in set(before) - set(after)}


def test_quality_filter_drops_low_quality_and_empty_texts(spark, folder):
    dropped_ids = get_dropped_ids(
        *run_stage(spark, corpus_pipeline.keep_good_quality, folder)
    )
    assert dropped_ids - {DIGITS} == JUNK | {NULL, EMPTY}


def test_language_filter_drops_only_undetermined_texts(spark, folder):
    dropped_ids = get_dropped_ids(
        *run_stage(spark, corpus_pipeline.keep_known_languages, folder)
    )
    assert dropped_ids == {NULL, EMPTY, DIGITS}


def test_deduplication_removes_exact_and_near_duplicates(spark, folder):
    before, after = run_stage(spark, corpus_pipeline.keep_one_of_each_group, folder)
    assert (
        get_dropped_ids(before, after) == {COPY, NEAR_COPY}
        and len(after) == len(before) - 3
    )


def test_only_the_secret_is_masked(spark, folder):
    before, after = run_stage(spark, corpus_pipeline.mask_secrets, folder)
    (old,), (new,) = set(before) - set(after), set(after) - set(before)
    assert new.text == old.text.replace(TOKEN, "<SECRET>") and new.n_chars == len(
        new.text
    )
    assert len(after) == len(before)


def test_end_to_end_run_packs_documents_that_pass_all_stages(spark, folder, tokenizer):
    pieces = (
        corpus_pipeline.run(spark, folder).orderBy("sequence_id", "offset").collect()
    )
    assert {piece.doc_id for piece in pieces} == CLEAN | {LEAKY, UNLABELLED, LONG, None}
    decoded = tokenizer.decode(
        np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
    )
    assert "token=<SECRET>" in decoded and TOKEN not in decoded


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
