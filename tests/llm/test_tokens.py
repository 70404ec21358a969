import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tillbook.llm import tokens

FRAGMENTS = [
    *"aAsSIK'.,! \n\x00\u0301\u0307\u00a0Σςßéıяŉ1",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "Endoftext|>",
]


def make_encoder_comparator(vocabulary_name):
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path(vocabulary_name))
    encoder = tokens.DocumentEncoder(tokenizer.to_str(), 2)

    def assert_matches_reference(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected

    return assert_matches_reference


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def compare(request):
    return make_encoder_comparator(request.param)


def test_edge_cases_match_reference_tokenizer_with_cold_and_warm_cache(compare):
    compare(EDGE_CASE_TEXTS[1:])
    compare(EDGE_CASE_TEXTS[:0:-1])


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.text(max_size=30) | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(compare, texts):
    compare(texts)


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_SLOT_BITS", 5)
    monkeypatch.setattr(tokens, "_CACHED_IDS", 900)
    compare = make_encoder_comparator("word_bpe_49k.json")
    rng = random.Random(2)
    for num_lines in (1, 4, 4, 60, 1, 4, 4, 4, 4):
        compare([prose(rng, num_lines), prose(rng, 1, "ru")])
