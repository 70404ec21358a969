"""Tests for document quality scoring. All low-quality texts are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df, get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    prose,
    with_conflicting_columns,
    words,
)
from tillbook.llm.arrays import RaggedArray
from tillbook.llm.chain_crf import fit_crf, compute_marginals, negative_log_likelihood
from tillbook.llm.line_features import extract_line_features
from tillbook.llm.quality import fit_quality_model, with_quality

BOUNDS = np.array([0, 1, 3, 9])


def junk(chance, lines=4):
    corrupt = chance.choice(
        [
            " | ".join,
            lambda tokens: "!! ".join(tokens).upper(),
            lambda tokens: f"{tokens[0]} " * len(tokens),
        ]
    )
    return "\n".join(
        corrupt(words(chance, chance.randint(8, 40))) for _ in range(lines)
    )


def create_labelled_data(spark, seed, n_docs):
    rng = random.Random(seed)
    labels = [i % 3 > 0 for i in range(n_docs)]
    texts = [
        (prose if is_high_quality else junk)(rng, rng.randint(1, 7))
        for is_high_quality in labels
    ]
    return documents(spark, texts), create_df(
        spark, "doc_id bigint, quality int", enumerate(map(int, labels))
    )


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = create_labelled_data(spark, 1, 200)
    return fit_quality_model(
        with_conflicting_columns(docs, "label", "ticket", "quality"),
        with_conflicting_columns(labels, "text"),
    )


def enumerate_labellings(emissions, coupling):
    """Return all possible label sequences for one chain and their probabilities."""
    labellings = np.array(list(product([0, 1], repeat=len(emissions))))
    weights = np.exp(
        [
            labels @ emissions + coupling * sum(a == b for a, b in pairwise(labels))
            for labels in labellings
        ]
    )
    return labellings, weights / weights.sum()


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force(coupling):
    emissions = RaggedArray(np.random.default_rng(1).normal(0, 2, 9), BOUNDS)
    expected = [
        probs @ labellings
        for labellings, probs in (
            enumerate_labellings(chain, coupling) for chain in emissions
        )
    ]
    assert compute_marginals(emissions, coupling) == pytest.approx(
        np.concatenate(expected)
    )


def test_loss_and_gradient_match_brute_force_and_fit_converges():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(9, 3))
    params = rng.normal(size=4)
    labels = RaggedArray(rng.integers(0, 2, 9).astype(float), BOUNDS)

    def reference_loss(params):
        distributions = (
            enumerate_labellings(chain, params[-1])
            for chain in RaggedArray(features @ params[:-1], BOUNDS)
        )
        pairs = zip(distributions, labels, strict=True)
        return -sum(
            np.log(probs[(labellings == observed).all(axis=1)][0])
            for (labellings, probs), observed in pairs
        )

    def numerical_gradient(params):
        return np.array(
            [
                (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
                for step in 1e-6 * np.eye(4)
            ]
        )

    loss, gradient = negative_log_likelihood(params, features, labels)
    assert loss == pytest.approx(reference_loss(params)) and gradient == pytest.approx(
        numerical_gradient(params), abs=1e-5
    )
    fitted_params = np.append(*fit_crf(features, labels, penalty=1))
    assert numerical_gradient(fitted_params) + fitted_params == pytest.approx(
        np.zeros(4), abs=0.02
    )


def test_classifies_unseen_documents_without_shuffle(spark, model):
    docs, labels = create_labelled_data(spark, 2, 150)
    scored_df = with_quality(docs, model)
    predictions = rows(scored_df.join(labels, "doc_id"), "quality_score", "quality")
    assert all(round(score) == label for score, label in predictions)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = random.Random(3)
    text = f"{prose(rng, 6)}\n{junk(rng, 3)}\n{prose(rng, 6)}"
    ((score, line_scores),) = rows(
        with_quality(documents(spark, [text]), model), "quality_score", "line_scores"
    )
    assert [round(line_score) for line_score in line_scores] == [1] * 6 + [0] * 3 + [
        1
    ] * 6
    assert score == pytest.approx(
        np.average(line_scores, weights=[len(line) + 1 for line in text.split("\n")])
    )


def test_line_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS[1:], "a b a b a b\na b a", "a b a", ""]
    unbatched = np.vstack(
        [extract_line_features(pa.array([text])).features() for text in texts]
    )
    assert (
        np.array_equal(extract_line_features(pa.array(texts)).features(), unbatched)
        and np.isfinite(unbatched).all()
    )


def test_handles_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n" * 40_000,
        junk(random.Random(4), 40) + generate_long_text(),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *[1] * (len(texts) - 1)]), "quality_score"
    )
    scores = rows(with_quality(docs, model), "quality_score", "line_scores")
    assert [len(line_scores) for _, line_scores in scores] == [
        (text or "").count("\n") + 1 for text in texts
    ]
    assert (
        all(0 <= score <= 1 for score, _ in scores)
        and scores[0] == scores[1]
        and scores[-1][0] > 0.9
    )


def test_unusable_labels_yield_neutral_scores(spark):
    docs = documents(spark, ["one", "two", "three"])
    labels = create_df(
        spark,
        "doc_id bigint, quality int",
        [(0, None), (1, 7), (2, 0), (2, 1), (99, 1), (None, 1)],
    )
    assert (
        rows(with_quality(docs, fit_quality_model(docs, labels)), "quality_score")
        == [(0.5,)] * 3
    )


def test_fits_on_small_single_class_sample(spark):
    docs, labels = create_labelled_data(spark, 5, 60)
    model = fit_quality_model(
        docs, labels.filter("quality = 1"), max_documents=10, max_lines=20
    )
    assert all(
        score > 0.5
        for (score,) in rows(
            with_quality(docs.filter("doc_id % 3 > 0"), model), "quality_score"
        )
    )


def test_handles_empty_input(spark, model):
    assert with_quality(documents(spark, []), model).count() == 0
