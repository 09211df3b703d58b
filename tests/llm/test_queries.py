"""Tests for the built-in queries against reference SQL, other libraries or held-out labels."""

import hashlib
import subprocess
import sys
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from tests.llm.corpus import documents
from tillhouse.llm import queries
from tillhouse.llm.fingerprints import Fingerprinter
from tillhouse.specs import sql_for


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize(
    "name", ["url_verdicts", "rule_verdicts", "shingle_components"]
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    conn = duckdb.connect()
    for table in ("documents", "pages"):
        conn.read_parquet(f"{medium_tables}/{table}.parquet").create_view(table)
    expected = conn.sql(sql_for(name))
    result_df = getattr(queries, name)(spark, medium_tables)
    assert result_df.columns == expected.columns
    assert Counter(map(tuple, result_df.collect())) == Counter(expected.fetchall())


def test_rules_use_no_python_udfs_and_match_labels(spark, medium_tables):
    result_df = queries.rule_verdicts(spark, medium_tables)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    labels = read_column_by_id(medium_tables, "labels", "quality")
    rows = [
        row
        for row in result_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in rows]) >= 0.99


def test_round_trips_match_reference_tokenizer(spark, medium_tables, tokenizer):
    expected = set()
    for doc_id, text in read_column_by_id(medium_tables, "documents", "text").items():
        ids = tokenizer.encode(text or "").ids
        expected.add(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        )
    result_df = queries.token_round_trips(spark, medium_tables)
    assert get_physical_plan(result_df).count("over_blocks(") == 2
    assert set(map(tuple, result_df.collect())) == expected


def test_pieces_cover_reference_token_ids_with_little_padding(
    spark, medium_tables, tokenizer
):
    texts = read_column_by_id(medium_tables, "documents", "text")
    ids = {
        n: np.array([*tokenizer.encode(text or "").ids, 1], "<u4")
        for n, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, medium_tables).collect()
    offsets = Counter()
    for piece in sorted(pieces):
        assert piece.start == offsets[piece.doc_id]
        offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : offsets[piece.doc_id]]
        )
    assert offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert offsets.total() >= 0.98 * 2048 * len({piece.sequence_id for piece in pieces})


def test_secret_digests_match_spans(spark, medium_tables):
    result_df = queries.secret_spans(spark, medium_tables)
    assert get_physical_plan(result_df).count("over_blocks(") == 1
    rows = result_df.collect()
    for row in rows:
        fixed_spans = [
            span for span in row.spans.split(",") if span and "credential" not in span
        ]
        assert row.base_sha256 == sha256(",".join(fixed_spans))
        assert len(fixed_spans) == row.n_assign + row.n_access + row.n_hex
    assert 0 < sum(bool(row.spans) for row in rows) < len(rows) / 10


def test_fixed_pattern_span_covers_full_match(spark, tmp_path):
    # These are fake test credentials.
    hex_secret = "9f1c04be7a35d268" * 2
    cases = [
        (None, "", ""),
        ("token=aaaa", "", ""),
        ('😀 "API_Key" : "Zk38dhq2"', "assign:3:23", ""),
        (f"token={hex_secret}", "assign:0:38,hex:6:38", ""),
        ("pwd: token=Zk38dhq2", "assign:5:19", ",credential:5:19"),
    ]
    documents(spark, [case[0] for case in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    expected = [
        (sha256(fixed_spans), fixed_spans + extra_spans)
        for _, fixed_spans, extra_spans in cases
    ]
    assert [(row.base_sha256, row.spans) for row in rows] == expected


def test_language_accuracy_on_held_out_documents(spark, medium_tables):
    labels = read_column_by_id(medium_tables, "documents", "lang")
    rows = queries.language_predictions(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_quality_recall_per_class_on_held_out_documents(spark, medium_tables):
    labels = read_column_by_id(medium_tables, "labels", "quality")
    rows = queries.quality_scores(spark, medium_tables).where("held_out").collect()
    for label in (0, 1):
        predictions = [row.predicted for row in rows if labels.get(row.doc_id) == label]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_pickled_tasks_run_without_package_installed(codec):
    pickled_tasks = cloudpickle.dumps(
        [codec.encode, Fingerprinter().embedding.fingerprints]
    )
    script = """import pickle, sys, pyarrow
sys.modules['tillhouse'] = None
assert all(len(task(pyarrow.array(['a b']))) == 1 for task in pickle.load(sys.stdin.buffer))"""
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_tasks, check=True, timeout=120
    )
