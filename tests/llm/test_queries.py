"""Tests for the named corpus queries on the sample tables."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, rows
from tests.llm.test_secret_scan import reference_pattern_spans
from tillbook.llm import queries


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    }


@pytest.fixture(scope="module")
def ids(docs):
    tokenizer = Tokenizer.from_file(queries.training_vocabulary().path)
    encodings = (
        tokenizer.encode(doc["text"] or "", add_special_tokens=False)
        for doc in docs.values()
    )
    return {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(docs, encodings, strict=True)
    }


@pytest.mark.parametrize(
    "name", ["embedding_duplicates", "line_dedup", "minhash_duplicates"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = getattr(queries, name)(spark, data_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        assert result.columns == expected.columns
        assert_same_rows(rows(result), expected.fetchall())


def test_language_id_accuracy_on_held_out_set(spark, data_dir, docs):
    predicted = queries.language_id(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in predicted} == {
        key: zlib.crc32(b"%d" % key) % 5 == 0 for key in docs
    }
    assert (
        np.mean(
            [
                row.lang_pred == docs[row.doc_id]["lang"]
                for row in predicted
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_quality_classifier_recall_on_held_out_set(spark, data_dir, docs):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    scored = queries.quality_scores(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in scored} == {
        key: zlib.crc32(b"%d" % key) % 3 == 1 for key in docs
    }
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_shards_are_balanced(spark, data_dir, docs):
    result = queries.balanced_shards(spark, data_dir).collect()
    sizes = Counter()
    texts = {doc_id: (doc["text"] or "").encode() for doc_id, doc in docs.items()}
    assert sorted(row[:3] for row in result) == [
        (key, len(text) + 16, zlib.crc32(text)) for key, text in texts.items()
    ]
    for row in result:
        sizes[row.shard] += row.size
    assert all(
        abs(sizes[shard] - sizes.total() / 40) <= max(row.size for row in result)
        for shard in range(40)
    )


def test_contamination_flags_exactly_documents_with_benchmark_items(
    spark, data_dir, docs
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = list(
        map(
            normalize,
            pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = {
        doc_id: any(map(normalize(doc["text"]).__contains__, items))
        for doc_id, doc in docs.items()
    }
    assert any(expected.values())
    assert (
        dict(
            rows(
                queries.benchmark_contamination(spark, data_dir),
                "doc_id",
                "contaminated",
            )
        )
        == expected
    )


def test_token_files_report_offsets_lengths_and_checksums(spark, data_dir, ids):
    offsets = iter(np.cumsum([0, *map(len, ids.values())]).tolist())
    expected = [
        (doc_id, next(offsets), len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in ids.items()
    ]
    assert sorted(rows(queries.token_files(spark, data_dir))) == expected


def test_sequence_packing_preserves_tokens_with_little_padding(spark, data_dir, ids):
    chunks = queries.sequence_packing(spark, data_dir).collect()
    total_tokens = sum(map(len, ids.values()))
    assert all(
        zlib.crc32(ids[row.doc_id][row.start :][: row.length]) == row.ids_crc32
        for row in chunks
    )
    assert (
        sum(row.length for row in chunks)
        == total_tokens
        > 0.99 * 4096 * len({row.sequence_id for row in chunks})
    )


def test_secret_scan_matches_reference_patterns(spark, data_dir, docs):
    scanned = queries.secret_scan(spark, data_dir).collect()
    assert len(scanned) == len(docs) and any(row.n_assign for row in scanned)
    for row in scanned:
        spans = reference_pattern_spans(docs[row.doc_id]["text"] or "", group=0)
        serialized = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, *_ in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake test data.
    texts = [
        f'😀 Token = "{"ab12" * 7}"',
        f"my_api_key:AKIA{'Q' * 16} secret=short",
        None,
    ]
    expected = ["assign:2:39,hex:11:39", "assign:3:31,access:11:31", ""]
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), tmp_path / "documents.parquet"
    )
    scanned = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    assert [row[1:4] for row in scanned] == [(1, 0, 1), (1, 1, 0), (0, 0, 0)]
    assert [row.base_sha256 for row in scanned] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]
    assert scanned[0].spans == expected[0]
