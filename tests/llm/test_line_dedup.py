import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_sentence,
    with_conflicting_columns,
)
from tillbook.llm.line_dedup import (
    LineCountStore,
    drop_repeated_lines,
    compute_line_hashes,
)


def brute_force(ids, texts, min_documents):
    def normalize(line):
        return line.encode().strip().lower()

    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_freqs = Counter(
        key for lines in lines_by_doc for key in set(map(normalize, lines)) if key
    )
    retained_by_doc = [
        [line for line in lines if doc_freqs[normalize(line)] < min_documents]
        for lines in lines_by_doc
    ]
    return [
        (
            doc_id,
            None if text is None else "\n".join(retained),
            len(lines),
            len(lines) - len(retained),
        )
        for doc_id, text, lines, retained in zip(
            ids, texts, lines_by_doc, retained_by_doc, strict=True
        )
    ]


def collect_results(deduped_df):
    return rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped")


def generate_corpus(seed, n_docs):
    rng = random.Random(seed)
    shared_lines = [
        "",
        "École",
        "école",
        "\u00a0x",
        "x",
        *(generate_sentence(rng, 3) for _ in range(70)),
    ]
    transforms = [
        str,
        str,
        str.upper,
        " \t{}\r".format,
        lambda _: generate_sentence(rng),
    ]
    lines_by_doc = (
        [
            rng.choice(transforms)(rng.choice(shared_lines))
            for _ in range(rng.randint(1, 8))
        ]
        for _ in range(n_docs)
    )
    return [
        "\n".join([*lines, *["Home"] * (i % 3)]) for i, lines in enumerate(lines_by_doc)
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_line_dedup_matches_brute_force(spark, as_if_large, batches):
    texts = generate_corpus(7, 200)
    deduped_df = drop_repeated_lines(documents(spark, texts), 10, batches)
    assert_same_rows(collect_results(deduped_df), brute_force(range(200), texts, 10))


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice\ntwice\ntwice",
        "twice",
        "thrice",
        "thrice",
        "own\nthrice\n" * 120_000,
        "a\nthrice",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None, 50, 50, 50, None]
    deduped_df = drop_repeated_lines(
        with_conflicting_columns(
            documents(spark, texts, ids), "row_key", "n_lines", "place"
        ),
        3,
        1,
    )
    assert_same_rows(collect_results(deduped_df), brute_force(ids, texts, 3))
    assert set(rows(deduped_df, "row_key", "place")) == {("clash", "clash")}


def test_runs_are_sorted_compacted_and_survive_restarts_and_replays(spark, tmp_path):
    texts, run_counts = generate_corpus(8, 100), []
    batches = [
        documents(spark, texts[start : start + 20], range(start, start + 20))
        for start in range(0, 100, 20)
    ]
    for batch_id, docs in enumerate(batches):
        store = LineCountStore(spark, str(tmp_path), min_documents=5, fanout=2)
        line_hashes = compute_line_hashes(docs)
        store.add(batch_id, line_hashes)
        store.add(batch_id, line_hashes)
        run_counts.append(store.runs_per_level)

    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    assert_same_rows(
        collect_results(store.strip(docs, line_hashes)),
        brute_force(range(100), texts, 5)[80:],
    )
    stored_hashes = [
        pq.read_table(file)["line_hash"].to_pylist()
        for file in sorted(tmp_path.glob("level*/*/*.parquet"))
    ]
    assert all(hashes == sorted(hashes) for hashes in stored_hashes)
    with pytest.raises(ValueError, match="only up to 5"):
        LineCountStore(spark, str(tmp_path), min_documents=6)


def test_known_frequent_line_is_not_stored_again(spark, tmp_path):
    store = LineCountStore(spark, str(tmp_path), min_documents=2)
    for batch_id in range(2):
        store.add(
            batch_id,
            compute_line_hashes(documents(spark, ["Home", f"Home\nnews {batch_id}"])),
        )
    assert [
        pq.read_table(run_dir).num_rows for run_dir in sorted(tmp_path.glob("level0/*"))
    ] == [2, 1]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, []), batches=1).count() == 0
