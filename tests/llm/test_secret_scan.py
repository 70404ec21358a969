"""Tests for secret scanning. All credentials here are fake and grant no access."""

import base64
import hashlib
import random
import re
import string
import uuid
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    with_conflicting_columns,
)
from tillbook.llm.secret_scan import SecretScanner, redacted_text, with_secrets
from tillbook.llm.tokens import vocabulary_path

FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "apikey",
    "ſecret",
    "toKen",
    "=",
    ":",
    " ",
    '"',
    "'",
    "\n",
    "\t",
    "😀",
]
FRAGMENTS += ["AKIA", "Q7ZX4M2P", "0123abcd", "deadbeefdeadbeef", "x", "-", "token=ab"]


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def scanner(ranks):
    return SecretScanner(Path(ranks).read_bytes(), 20, 2.0)


def reference_pattern_spans(text, group=2):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_regex, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=400)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference(scanner, text):
    (spans,) = scanner.scan(pa.array([text]))
    assert [span for span in spans if span[0] != "random"] == reference_pattern_spans(
        text
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters,
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_nearly_all_random_strings(scanner, alphabet):
    rng = random.Random(9)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(1000)]
    assert sum(map(scanner.looks_random, keys)) >= 980


def test_digests_identifiers_and_words_are_not_flagged_as_random(scanner):
    digest = hashlib.sha256(b"made up")
    non_secrets = [
        digest.hexdigest().upper(),
        f"0x{digest.hexdigest()[:40]}",
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        str(uuid.UUID(bytes=digest.digest()[:16])),
        f"api/v2/orders/{uuid.UUID(bytes=digest.digest()[16:])}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "2023-01-02-1234-5678-9012",
        "AbstractSingletonProxyFactoryBean",
        "parseXMLHttp2RequestID",
        "x86_64_gnu_lib_cfg_tmp_v2",
        "MAX_TCP_RTT_MS_IPV6_X",
        "Donaudampfschifffahrtsgesellschaft",
        "a" * 100_000,
    ]
    assert not list(filter(scanner.looks_random, non_secrets))


def test_spans_use_code_point_offsets_and_are_redacted(spark, ranks):
    text = f'😀 token = "{"ab12" * 7}" and q8Zr2LxT0vNw7KpB3mYc5HdG.'
    scanned_df = with_secrets(
        documents(spark, [text, "nothing", None, "AKIA" + "A" * 16]), ranks
    )
    assert list(map(tuple, scanned_df.first().secrets)) == [
        ("assign", 11, 39),
        ("hex", 11, 39),
        ("random", 45, 69),
    ]
    expected_texts = [
        '😀 token = "[SECRET]" and [SECRET].',
        "nothing",
        None,
        "[SECRET]",
    ]
    assert rows(scanned_df, redacted_text()) == [
        (expected,) for expected in expected_texts
    ]
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_handles_edge_case_rows(spark, ranks):
    long_text = generate_long_text()
    blob = base64.b64encode(random.Random(1).randbytes(300_000)).decode()
    texts = [*EDGE_CASE_TEXTS, f"{long_text} secret: hunter2", blob]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, *[1] * (len(texts) - 1)]), "secrets"
    )
    actual = [
        list(map(tuple, spans))
        for (spans,) in rows(with_secrets(docs_df, ranks), "secrets")
    ]
    assert actual == [
        *[[]] * len(EDGE_CASE_TEXTS),
        [("assign", len(long_text) + 9, len(long_text) + 16)],
        [("random", 0, len(blob))],
    ]


def test_handles_empty_input(spark, ranks):
    assert with_secrets(documents(spark, []), ranks).count() == 0
