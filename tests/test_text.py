import sys
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import evaluate, reference_normalize_name
from tillbook.functions.text import (
    ascii_forms,
    fold_name,
    normalize_text,
    folds_to_empty,
)

NORMALIZATION_CASES = {
    "Pantalón": "pantalon",
    "Pantalo\N{COMBINING ACUTE ACCENT}n": "pantalon",
    "\xa0A\xa0b\xa0": "a b",
    "\x1cx\x1f\t\n": "x",
    "\x00x\x08": "\x00x\x08",
    "ﬁno": "fino",
    "largo ¾ ½": "largo 34 12",
    "Ⅷ™ﬃ": "viiitmffi",
    "Ｆａｌｄａ": "falda",
    "Straße": "strae",
    "外套": "",
    "ß x ß": "x",
    "a￿ﬁ￿b": "afib",
    "$1\\ﬁ$2": "$1\\fi$2",
    "": "",
    None: None,
}


def test_normalizes_known_spellings(spark):
    assert evaluate(spark, "string", NORMALIZATION_CASES, fold_name) == list(
        NORMALIZATION_CASES.values()
    )


def test_normalizes_all_assigned_unicode_characters(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn", "Co")
    ]
    texts = [
        "|".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    assert evaluate(spark, "string", texts, fold_name) == [
        reference_normalize_name(text) for text in texts
    ]


def test_normalizes_long_name_without_truncation(spark):
    name = "Ñ" * 100_000 + "™" + "x" * 100_000 + "ﬁN "
    assert evaluate(spark, "string", [name], fold_name) == [
        reference_normalize_name(name)
    ]


_EDGE_CASE_CHARS = st.sampled_from([*ascii_forms(), *" \t\n\x1c\x85￿" * 100])


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(_EDGE_CASE_CHARS | st.characters(codec="utf-8"), max_size=12),
        min_size=25,
        max_size=25,
    )
)
def test_normalization_matches_reference_and_is_idempotent(spark, names):
    expected = [reference_normalize_name(name) for name in names]
    assert evaluate(spark, "string", names + expected, fold_name) == expected * 2
    assert evaluate(spark, "string", names, folds_to_empty) == [
        name == "" for name in expected
    ]
    assert [normalize_text(name) for name in names] == expected
