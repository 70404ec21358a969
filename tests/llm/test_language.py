import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_long_text,
    prose,
    generate_sentence,
    with_conflicting_columns,
)
from tillbook.llm.language import fit_language_model, with_language

_RNG = random.Random(1)
LANGS = list(SYLLABLES) * 12
TEXTS = [prose(_RNG, lang=lang) for lang in LANGS]


@pytest.fixture(scope="module")
def examples(spark):
    return documents(
        spark, [*TEXTS, None, "", "unlabelled"], langs=[*LANGS, "fr", "es", None]
    ).repartition(3)


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(with_conflicting_columns(examples, "gram", "count"))


def reference_code_length(training_texts, text, order):
    """Compute the PPM code length of ``text`` in bits, one byte at a time (reference implementation)."""

    def extract_ngrams(text):
        padded = b"\xff" * order + text.encode()
        return [
            (padded[pos - order : pos], padded[pos])
            for pos in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        ngram
        for training_text in training_texts
        for ngram in extract_ngrams(training_text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1

    def compute_probability(context, byte):
        escape_prob, excluded = 1, set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return sum(
        -math.log2(compute_probability(*ngram)) for ngram in extract_ngrams(text)
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(examples, order):
    model = fit_language_model(examples, order)
    texts = [*EDGE_CASE_TEXTS[1:12], TEXTS[0], generate_sentence(_RNG, lang="ru")]
    assert list(model.trees) == ["de", "en", "ru"]
    german_texts = [
        text for text, lang in zip(TEXTS, LANGS, strict=True) if lang == "de"
    ]
    expected = [reference_code_length(german_texts, text, order) for text in texts]
    assert model.code_lengths(pa.array(texts))[:, 0] == pytest.approx(expected)


@pytest.mark.parametrize("max_grams", [10**6, 900])
def test_next_byte_probabilities_sum_to_one_with_and_without_pruning(
    examples, max_grams
):
    trees = fit_language_model(examples, max_grams=max_grams).trees
    assert sum(map(len, trees.values())) <= max_grams
    for context in (b"the", b"qng", b"qqq"):
        ngrams = np.array(
            [int.from_bytes(b"\x01" + context + bytes([byte])) for byte in range(256)]
        )
        assert np.exp2(-trees["en"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_classifies_unseen_sentences_without_shuffle(spark, model):
    scored_df = with_language(
        documents(
            spark, [generate_sentence(_RNG, 4, lang) for lang in LANGS], langs=LANGS
        ),
        model,
    )
    assert all(
        lang == predicted for lang, predicted in rows(scored_df, "lang", "lang_pred")
    )
    plan = get_physical_plan(scored_df.filter("lang_score > 0.5"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_scores_long_text_without_truncation(spark, model):
    text = prose(_RNG, 300, "de") + generate_long_text()
    assert rows(with_language(documents(spark, [text]), model), "lang_pred") == [
        ("en",)
    ]


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, ids=[None, 1] * len(EDGE_CASE_TEXTS)),
        "lang_pred",
    )
    predictions = rows(with_language(docs, model), "text", "lang_pred", "lang_score")
    assert [text for text, *_ in predictions] == EDGE_CASE_TEXTS * 2
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_handles_invalid_utf8(spark, model):
    malformed_df = spark.sql(
        "SELECT concat('thering ', string(X'FFC3'), ' whouly') AS text"
    )
    assert rows(with_language(malformed_df, model), "lang_pred") == [("en",)]


def test_breaks_language_ties_alphabetically(spark):
    duplicate_docs = documents(spark, ["same", "same"], langs=["nn", "nb"])
    assert (
        rows(
            with_language(duplicate_docs, fit_language_model(duplicate_docs)),
            "lang_pred",
            "lang_score",
        )
        == [("nb", 0.5)] * 2
    )


def test_handles_empty_inputs(spark, model):
    empty_df = documents(spark, [])
    assert with_language(empty_df, model).count() == 0
    assert rows(
        with_language(documents(spark, ["text"]), fit_language_model(empty_df)),
        "lang_pred",
    ) == [("und",)]
