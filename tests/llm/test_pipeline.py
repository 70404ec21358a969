import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import arrow_table, rows
from tests.llm.corpus import (
    documents,
    prose,
    generate_sentence,
    with_conflicting_columns,
)
from tillbook.storage.scratch import materialize_to_parquet

_RNG = random.Random(11)
QUESTION = generate_sentence(_RNG, 20)
ARTICLE = generate_sentence(_RNG, 200)
FOOTER = "All rights reserved."
CLEAN_DOCS = {
    doc_id: prose(_RNG, lang="de" if doc_id % 2 else "en") for doc_id in range(12)
}
INJECTED_DOCS = {
    20: None,
    21: "12345 !!!",
    30: f" {FOOTER.upper()}\n",
    40: ARTICLE,
    41: ARTICLE,
    42: f"{ARTICLE} With three more.",
    50: f"{prose(_RNG)} {QUESTION}",
}


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        arrow_table("item_id bigint, text string", [(1, QUESTION)]),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


@pytest.fixture
def docs(spark):
    texts = [
        *(f"{text}\n{FOOTER}" for text in CLEAN_DOCS.values()),
        *INJECTED_DOCS.values(),
        ARTICLE,
    ]
    langs = ["en", None, *["en", "de"] * 5, *["en"] * (len(INJECTED_DOCS) + 1)]
    return documents(spark, texts, [*CLEAN_DOCS, *INJECTED_DOCS, 40], langs)


def test_each_stage_drops_only_expected_documents(spark, docs, data_dir):
    docs, dropped_ids = (
        with_conflicting_columns(
            docs, "row", "lang_score", "n_dropped", "kept", "row_key"
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_to_parquet(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in set(rows(docs, "doc_id")) - set(rows(output_df, "doc_id"))
        }
        docs = output_df

    assert dropped_ids == {
        "language_id": {20, 21},
        "line_dedup": {30},
        "near_dedup": {41, 42},
        "decontamination": {50},
    }
    expected = [
        (doc_id, text, "de" if doc_id % 2 else "en", len(text))
        for doc_id, text in (CLEAN_DOCS | {40: ARTICLE}).items()
    ]
    assert sorted(rows(docs, "doc_id", "text", "lang", "n_chars")) == expected


def test_drops_unlabelled_text_in_unknown_script(spark, data_dir):
    rng = random.Random(12)
    texts = [prose(rng, 20, lang) for lang in ("en", "de", "de", "ru")]
    identified_df = corpus_pipeline.identify_languages(
        spark, documents(spark, texts, langs=["en", "de", None, None]), data_dir
    )
    assert sorted(rows(identified_df, "doc_id", "lang")) == [
        (0, "en"),
        (1, "de"),
        (2, "de"),
    ]


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_end_to_end(spark, docs, data_dir, is_empty):
    (docs.limit(0) if is_empty else docs).write.parquet(f"{data_dir}/documents.parquet")
    packed_doc_ids = {
        doc_id for (doc_id,) in rows(corpus_pipeline.run(spark, data_dir), "doc_id")
    }
    assert packed_doc_ids == (set() if is_empty else {*CLEAN_DOCS, 40})
