"""Document quality scoring using a linear-chain conditional random field (CRF) over lines.

The CRF labels each line good or bad based on its own features and those of its neighbours. A document's
quality score is the expected fraction of its characters that are in good lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import RaggedArray, row_indices, concat_ranges
from tillbook.llm.chain_crf import fit_crf, compute_marginals
from tillbook.llm.frames import bounded_sample
from tillbook.llm.line_features import Lines, extract_line_features
from tillbook.llm.tasks import (
    map_batches,
    slice_by_size,
    iter_text_slices,
    sanitized_text,
    with_text_results,
)
from tillbook.storage.scratch import materialize_to_parquet

_TRAINING_CHAIN_LINES = 32
_LINES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class QualityModel:
    """CRF whose unary score for a good line is ``features @ weights + bias``; ``coupling`` favours equal adjacent labels."""

    weights: np.ndarray
    bias: float
    coupling: float

    def score(self, texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        unary_scores = np.concatenate(
            [
                (lines.features(line_slice) * self.weights).sum(axis=1)
                for line_slice in _line_batch_slices(lines)
            ]
        )
        p_good = compute_marginals(
            RaggedArray(unary_scores + self.bias, lines.bounds), self.coupling
        )
        quality = (
            RaggedArray(p_good * lines.lengths, lines.bounds).sums()
            / RaggedArray(lines.lengths, lines.bounds).sums()
        )
        return [
            quality.clip(0, 1),
            RaggedArray(p_good.astype(np.float32), lines.bounds).as_lists(),
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 50_000,
    penalty: float = 3.0,
) -> QualityModel:
    """Fit the CRF to ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Trains on a sample of at most ``max_documents`` labelled documents and ``max_lines`` lines, truncating the
    longest documents first. Each line inherits its document's label. Documents are concatenated in random order
    and split into chains, so the training data also includes transitions between labels.

    Labels are ignored if they are null, are not 0 or 1, conflict with each other, or have no matching document.
    If no valid labels remain, the model scores every text 0.5.
    """
    valid_labels = materialize_to_parquet(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, "doc_id", max_documents, valid_labels.count())
    )
    sampled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    labelled = sampled_docs.select(
        F.xxhash64("doc_id", "text").alias("ticket"), "label", sanitized_text()
    )
    schema = "ticket long, place long, label int, features array<float>"
    lines = materialize_to_parquet(map_batches(labelled, _label_lines, schema))
    table = (
        lines.orderBy(
            F.floor(F.col("place") / _TRAINING_CHAIN_LINES), "ticket", "place"
        )
        .limit(max_lines)
        .toArrow()
    )
    if not len(table):
        return QualityModel(np.zeros(1), 0.0, 0.0)

    features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(len(table), -1)
        .astype(float)
    )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    design_matrix = np.column_stack([(features - mean) / std, np.ones(len(table))])
    chain_bounds = np.append(
        np.arange(0, len(table), _TRAINING_CHAIN_LINES), len(table)
    )
    coefs, coupling = fit_crf(
        design_matrix,
        RaggedArray(table["label"].to_numpy().astype(float), chain_bounds),
        penalty,
    )
    weights = coefs[:-1] / std
    return QualityModel(weights, float(coefs[-1] - weights @ mean), coupling)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` (from 0 to 1) and ``line_scores`` (each line's probability of being good).

    Scores depend only on the full ``text`` and need no shuffle. A null or empty text is scored as one empty line.
    All rows are preserved, including duplicates, and existing columns with the same names are overwritten.
    """
    return with_text_results(
        docs, model.score, "quality_score double, line_scores array<float>"
    )


def _line_batch_slices(lines: Lines) -> list[slice]:
    return slice_by_size(np.ones(len(lines.lengths), int), _LINES_PER_BATCH)


def _label_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in iter_text_slices(batches):
        lines = extract_line_features(batch["text"])
        text_idx = row_indices(lines.bounds)
        positions = concat_ranges(0, np.diff(lines.bounds))
        for line_slice in _line_batch_slices(lines):
            features = lines.features(line_slice)
            feature_lists = RaggedArray(
                features.ravel(), np.arange(0, features.size + 1, features.shape[1])
            ).as_lists()
            yield [
                batch["ticket"].take(text_idx[line_slice]),
                positions[line_slice],
                batch["label"].take(text_idx[line_slice]),
                feature_lists,
            ]
