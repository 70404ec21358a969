import random
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import LARGE_DATA_CONF, assert_same_rows, create_df, rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    prose,
    with_conflicting_columns,
)
from tillbook.llm.perfect_hash import (
    compute_buckets,
    find_pilots,
    compute_fingerprints,
    compute_slots,
)
from tillbook.llm.queries import training_vocabulary
from tillbook.llm.token_store import (
    TokenStore,
    read_tokens,
    read_stored_ids,
    write_token_store,
)
from tillbook.llm.tokens import Vocabulary

_RNG = random.Random(5)
TEXTS = [*EDGE_CASE_TEXTS, generate_long_text(), *(prose(_RNG) for _ in range(300))]
IDS = [-(2**63), 2**63 - 1, *_RNG.sample(range(-(10**12), 10**12, 2), len(TEXTS) - 2)]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(training_vocabulary().path)
    sorted_docs = sorted(zip(IDS, TEXTS, strict=True))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in sorted_docs
    }


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("token store")
    docs_df = with_conflicting_columns(
        documents(spark, TEXTS, IDS), "shard", "offset", "file"
    )
    with settings(spark, LARGE_DATA_CONF):
        write_token_store(docs_df, str(root), training_vocabulary())
    (root / "shards" / "000001-left-by-a-lost-executor.ids").write_bytes(b"half a file")
    return TokenStore.open(str(root))


@pytest.mark.parametrize("count", [1, 2, 3, 10, 1000, 100_000])
def test_hash_is_perfect_and_minimal(count):
    fingerprints = compute_fingerprints(np.arange(count) * 1024)
    pilots = find_pilots(fingerprints)
    assert sorted(
        compute_slots(fingerprints, pilots[compute_buckets(fingerprints, count)], count)
    ) == list(range(count))


def test_shards_contain_only_token_ids_in_document_order(store, expected):
    assert len(store.shards) > 1 and len(store.parts) > 1
    written = np.concatenate(
        [np.fromfile(f"{store.root}/{name}", "<u2") for name, _ in store.shards]
    )
    assert written.tolist() == [
        token_id for ids in expected.values() for token_id in ids
    ]


def test_all_documents_round_trip(spark, store, expected):
    offsets = accumulate(map(len, expected.values()), initial=0)
    expected_rows = [
        (doc_id, next(offsets), len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, ids in expected.items()
    ]
    assert (
        sorted(rows(read_tokens(read_stored_ids(spark, store), store))) == expected_rows
    )


def test_lookup_matches_only_stored_keys(spark, store, expected):
    stored_keys = [*IDS[::7], IDS[7]]
    missing_keys = list(range(1, 600, 2))
    tokens_df = read_tokens(
        create_df(
            spark,
            "doc_id bigint",
            [(key,) for key in (*stored_keys, *missing_keys, None)],
        ),
        store,
    )
    assert_same_rows(
        rows(tokens_df, "doc_id", "ids"),
        [(key, np.array(expected[key], "<u4").tobytes()) for key in stored_keys],
    )
    assert all(store.get(doc_id).tolist() == ids for doc_id, ids in expected.items())
    assert all(store.get(key) is None for key in missing_keys)


def test_handles_null_and_duplicate_doc_ids_and_32_bit_token_ids(spark, tmp_path):
    docs_df = documents(spark, ["a", "a", "a", "a a"], [5, 5, None, 6])
    store = write_token_store(
        docs_df, f"file://{tmp_path}", Vocabulary(training_vocabulary().path, 70_000)
    )
    tokens_df = read_tokens(read_stored_ids(spark, store), store)
    assert sorted(rows(tokens_df, "doc_id", "start", "n_tokens")) == [
        (5, 2, 2),
        (5, 2, 2),
        (6, 6, 3),
    ]
    assert store.get(6)[-1] == 70_000


def test_empty_store_has_no_matches_and_cannot_be_overwritten(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path), training_vocabulary()
    )
    assert (
        store.get(1) is None
        and read_tokens(documents(spark, ["a"]), store).count() == 0
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_store(documents(spark, ["a"]), str(tmp_path), training_vocabulary())
