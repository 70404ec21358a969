"""Helpers for building small test corpora. All texts, including the malformed ones, are synthetic."""

import random

from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th er an ing wh ou ed ly ble tion st he".split(),
    "de": "sch ung keit ei zu pf ü ä ver ch lich ge".split(),
    "ru": "ст но ко ра ни ов пре ть ая щи ел до".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "123 456 !!!",
    "a",
    "\x00",
    "\x00" * 16,
    "École ÉCOLE e\u0301cole \u0301alone İstanbul ΟΔΟΣ ẞ",
    "no\u00a0break and\u0085other\x1cspaces",
    "😀 emoji 👩\u200d👩\u200d👧 and 𝔣𝔯𝔞𝔨𝔱𝔲𝔯",
    "没有空格的一句话。还有一句。",
    "it's they'll <|endoftext|> x<|startoftext|>y",
    "sixteen-letters!a sixteen-letters!b sixteen-letters!",
    "x" * 5000,
    "line\r\n\r\nends\r",
]


def words(chance, count, lang="en"):
    return [
        "".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 4)))
        for _ in range(count)
    ]


def generate_sentence(chance, n_words=12, lang="en"):
    return " ".join(words(chance, n_words, lang)).capitalize() + "."


def prose(chance, lines=4, lang="en"):
    return "\n".join(
        generate_sentence(chance, chance.randint(8, 40), lang) for _ in range(lines)
    )


def generate_long_text():
    """Generate a text that exceeds the slice size a task processes at a time."""
    return prose(random.Random(0), 8000)


def documents(spark, texts, ids=None, langs=None):
    ids = ids or range(len(texts))
    langs = langs or [None] * len(texts)
    records = zip(ids, texts, langs, strict=True)
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, "test", None if row[1] is None else len(row[1])) for row in records],
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own columns, plus one that requires quoting."""
    return df.withColumns({name: F.lit("clash") for name in (*names, "a.b `c`")})


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
