import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, reference_connected_components
from tillbook.llm.arrays import (
    RaggedArray,
    span_hashes,
    union_sets,
    utf8_bytes,
    find_word_spans,
)
from tillbook.llm.tasks import slice_by_size, iter_group_batches

TEXTS = st.lists(
    st.text("ab \n\t\x00\x1cé😀", max_size=40) | st.sampled_from(EDGE_CASE_TEXTS[1:]),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_word_spans_respect_text_boundaries_and_hash_without_collisions(texts):
    data = utf8_bytes(pa.array(["cut off", *texts])[1:])
    spans = find_word_spans(data)
    words = [
        data.values[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends, strict=True)
    ]
    assert [
        list(row) for row in RaggedArray(np.array(words, object), spans.bounds)
    ] == [re.findall("[^ \t-\r]+", text) for text in texts]
    hashes = span_hashes(data.values, spans).tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_sets_finds_connected_components(edges):
    roots = np.arange(30)
    for edge_batch in (edges[::2], edges[1::2]):
        union_sets(roots, *np.array(edge_batch, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(30), edges)


def test_slice_by_size_covers_each_row_once():
    assert slice_by_size(np.array([4, 5, 30, 0, 1, 9]), 10) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]
    assert slice_by_size(np.array([], int)) == []


def test_group_can_span_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    assert [
        group["key"].to_pylist() for group in iter_group_batches(batches, "key")
    ] == [[1], [2, 2, 2], [3]]
