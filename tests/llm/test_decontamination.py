"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random

import pytest

from tests.helpers import assert_same_rows, create_df, results_of, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    prose,
    with_conflicting_columns,
    words,
)
from tillbook.llm import decontamination
from tillbook.llm.decontamination import (
    find_benchmark_leaks,
    contamination_report,
    drop_contaminated,
)

QUESTION_TEMPLATE = "{} walks {} with {}. Then {} gives {} pears to {}, and {} eats {}. How many has {} left?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", "5 km", "Boris", "Anna", "12", "Boris", "Boris", "3", "Boris"
)
SHORT_QUESTION = "which river runs through the old town"
CJK_QUESTION = "小明每天早上走路去学校需要多少分钟"

CASES = {
    "verbatim": (ORIGINAL_QUESTION, "1", 0),
    "other case, punctuation and line breaks": (
        ORIGINAL_QUESTION.upper().replace(" ", " \n").replace(".", ";"),
        "1",
        0,
    ),
    "lower case": (ORIGINAL_QUESTION.lower(), "1", 0),
    "other numbers, names and units": (
        QUESTION_TEMPLATE.format(
            "Mary Jane",
            "2.5 miles",
            "Éva",
            "Mary Jane",
            "twenty-one",
            "Éva",
            "Éva",
            "1,000",
            "Éva",
        ),
        "1",
        1,
    ),
    "one name made several": (
        QUESTION_TEMPLATE.format(
            "Eve", "9 m", "Tom", "Ida", "8", "Sam", "Max", "7", "Joe"
        ),
        "",
        0,
    ),
    "two names made one": (
        QUESTION_TEMPLATE.format(
            "Eve", "9 m", "Eve", "Eve", "8", "Eve", "Eve", "7", "Eve"
        ),
        "",
        0,
    ),
    "only the start": ("Anna walks 5 km with Boris. Then Anna gives up.", "", 0),
    "an item shorter than a window": (f"Say: {SHORT_QUESTION}?", "2", 0),
    "most of that item": (SHORT_QUESTION.removesuffix(" town"), "", 0),
    "an item too short to tell": ("yes or no", "", 0),
    "no spaces": (f"问题{CJK_QUESTION}答案", "4", 0),
    "two items": (
        f"{SHORT_QUESTION}. {ORIGINAL_QUESTION} {ORIGINAL_QUESTION}",
        "1,2",
        0,
    ),
}


def items(spark, records):
    return create_df(spark, "item_id bigint, text string", records)


@pytest.fixture(scope="module")
def benchmark(spark):
    records = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, "yes or no"),
        (4, CJK_QUESTION),
        (5, None),
        (6, ""),
    ]
    return with_conflicting_columns(items(spark, records), "key", "window", "slots")


def test_contamination_report_classifies_question_variants(spark, benchmark):
    rng = random.Random(4)
    docs = documents(
        spark, [f"{prose(rng)} {text} {prose(rng)}" for text, *_ in CASES.values()]
    )
    actual = sorted(
        rows(
            contamination_report(docs, benchmark),
            "doc_id",
            "items",
            "n_altered",
            "contaminated",
        )
    )
    assert {name: row[1:] for name, row in zip(CASES, actual, strict=True)} == {
        name: (item_ids, n_altered, bool(item_ids))
        for name, (_, item_ids, n_altered) in CASES.items()
    }


def reference_leaks(texts, questions):
    expected = []
    for doc_id, text in enumerate(texts):
        ngrams = [text[start : start + 8] for start in range(len(text) - 7)]
        for item_id, item in enumerate(questions):
            match_starts = [
                start for start in range(len(item)) if item[start : start + 8] in ngrams
            ]
            matched_words = len(
                {start + offset for start in match_starts for offset in range(8)}
            )
            expected += [(doc_id, item_id, matched_words)] * (
                matched_words >= min(13, 0.7 * len(item))
            )
    return expected


def collect_leaks(spark, texts, questions):
    docs = documents(spark, list(map(" ".join, texts)))
    benchmark = items(spark, enumerate(map(" ".join, questions)))
    return rows(
        find_benchmark_leaks(docs, benchmark),
        "row_key.doc_id",
        "item_id",
        "matched_words",
    )


def test_verbatim_leaks_match_brute_force(spark, as_if_large):
    rng = random.Random(5)
    questions = [words(rng, rng.randint(8, 40)) for _ in range(30)]
    texts = [
        [
            *words(rng, 9),
            *rng.choice(questions)[rng.randint(0, 6) : rng.randint(8, 30)],
            *words(rng, 9),
        ]
        for _ in range(150)
    ]
    expected = reference_leaks(texts, questions)
    assert 20 < len(expected) < 130
    assert_same_rows(collect_leaks(spark, texts, questions), expected)


def test_common_phrase_counts_toward_overlap_but_generates_no_candidate_pairs(
    spark, as_if_large
):
    rng = random.Random(6)
    prefix, suffix = words(rng, 12), words(rng, 9)
    questions = [[*prefix, *words(rng, 10), *suffix * (i < 3)] for i in range(100)]
    texts = [[*words(rng, 5), *prefix, "elsewhere", *words(rng, 5)] for _ in range(200)]
    texts += [questions[7], questions[8][:13], [*prefix, "elsewhere", *suffix]]

    with results_of(decontamination, "_matches") as matches:
        leaks = collect_leaks(spark, texts, questions)
    assert_same_rows(leaks, reference_leaks(texts, questions))
    assert {(200, 7, 22), (201, 8, 13), (202, 0, 21)} <= set(leaks)
    assert {doc_id for (doc_id,) in rows(matches[0], "row_key.doc_id")} == {
        200,
        201,
        202,
    }


def test_ngrams_do_not_cross_document_boundaries(spark, benchmark):
    docs = documents(spark, ["which river runs", "through the old town"])
    assert find_benchmark_leaks(docs, benchmark).isEmpty()


def test_handles_edge_case_rows(spark, benchmark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_long_text()} {ORIGINAL_QUESTION}",
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION,
        "clean",
        ORIGINAL_QUESTION,
        "clean",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 100, 101, 101, 101, None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "row_key", "key", "items", "contaminated"
    )
    expected = [
        (doc_id, ORIGINAL_QUESTION in (text or ""))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    assert_same_rows(
        rows(contamination_report(docs, benchmark), "doc_id", "contaminated"), expected
    )
    clean_rows = [
        row
        for row, (_, contaminated) in zip(rows(docs), expected, strict=True)
        if not contaminated
    ]
    assert_same_rows(rows(drop_contaminated(docs, benchmark)), clean_rows)


def test_detects_benchmark_item_with_null_id(spark):
    report_df = contamination_report(
        documents(spark, [SHORT_QUESTION]), items(spark, [(None, SHORT_QUESTION)])
    )
    assert rows(report_df) == [(0, True, 1, "", 7, 0)]


def test_handles_empty_inputs(spark, benchmark):
    assert contamination_report(documents(spark, []), benchmark).count() == 0
    assert rows(
        contamination_report(documents(spark, [ORIGINAL_QUESTION]), items(spark, []))
    ) == [(0, False, 0, "", 0, 0)]
