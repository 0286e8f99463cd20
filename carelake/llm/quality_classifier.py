"""Quality grades by ordinal regression on hashed text.

One weight vector over hashed text features is shared by all grades; ordered thresholds
along it separate the grades (a cumulative-link model). It gives an expected grade, and
the probability of at least a wanted grade for selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType

from carelake.llm.labelled import labelled_sample
from carelake.llm.words import Splitter, schema_with, text_blocks, with_columns
from carelake.session import ship_code

FEATURE_BITS = 11
N_FEATURES = (1 << FEATURE_BITS) + 2
#: Documents whose features are held at once: 16 MB.
BLOCK_ROWS = 1024


def text_features(splitter: Splitter, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per document: roots of the shares of hashed three-byte pieces, and of words that repeat.

    The last two columns are the share of words equal to the one before, and of words
    that the document has had before.
    """
    n, size = len(offsets) - 1, 1 << FEATURE_BITS
    out = np.zeros((n, N_FEATURES), np.float32)
    if len(data) > 2:
        b = data.astype(np.uint32)
        piece = ((b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D))
                 * np.uint32(0x27D4EB2F)) >> np.uint32(32 - FEATURE_BITS)
        doc = np.repeat(np.arange(n), np.diff(offsets))
        inside = doc[:-2] == doc[2:]
        out[:, :size] = np.bincount(doc[:-2][inside] * size + piece[inside], minlength=n * size).reshape(n, size)
    words = splitter.words(data, offsets)
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1]))
    out[:, size] = np.bincount(words.doc[again], minlength=n)
    _, first = np.unique(words.hash ^ (words.doc.astype(np.uint64) << np.uint64(40)), return_index=True)
    out[:, size + 1] = words.per_doc() - np.bincount(words.doc[first], minlength=n)
    out[:, :size] /= np.maximum(out[:, :size].sum(axis=1, keepdims=True), 1)
    out[:, size:] /= np.maximum(words.per_doc()[:, None], 1)
    return np.sqrt(out)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """Grades 0..len(thresholds); the probability of more than k is sigmoid(x @ weights - thresholds[k])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, x: np.ndarray) -> np.ndarray:
        return sigmoid((x @ self.weights)[:, None] - self.thresholds)


def fit_grades(x: np.ndarray, grade: np.ndarray, n_grades: int, steps: int = 200, ridge: float = 1e-4) -> GradeModel:
    """Maximum likelihood by Adam, on ``x`` standardised in place; thresholds are a first one and positive gaps, so they stay in order."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x -= mean
    x /= scale
    above = np.array([(grade > k).mean() for k in range(n_grades - 1)]).clip(0.01, 0.99)
    start = np.log((1 - above) / above)
    params = np.r_[np.zeros(x.shape[1]), start[0], np.log(np.maximum(np.diff(start), 0.05))]
    d, first, second, rows = x.shape[1], 0.0, 0.0, np.arange(len(grade))
    for step in range(1, steps + 1):
        cuts = np.cumsum(np.r_[params[d], np.exp(params[d + 1:])])
        p = np.c_[np.ones(len(x)), sigmoid((x @ params[:d].astype(x.dtype))[:, None] - cuts), np.zeros(len(x))]
        slope = p * (1 - p)
        likely = np.maximum(p[rows, grade] - p[rows, grade + 1], 1e-9)
        by_cut = np.zeros((len(x), n_grades + 1))
        by_cut[rows, grade] += slope[rows, grade] / likely
        by_cut[rows, grade + 1] -= slope[rows, grade + 1] / likely
        to_cuts = -by_cut[:, 1:-1].mean(axis=0)
        tail = np.cumsum(to_cuts[::-1])[::-1]
        slope = np.r_[by_cut.sum(axis=1).astype(x.dtype) @ x / len(x) - ridge * params[:d], tail[0], tail[1:] * np.exp(params[d + 1:])]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        params = params + 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights = params[:d] / scale
    return GradeModel(weights, np.cumsum(np.r_[params[d], np.exp(params[d + 1:])]) + mean @ weights)


def train_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, most_labelled: int = 4000) -> GradeModel | None:
    """Fits on at most ``most_labelled`` rated documents; ``ratings``: doc_id, label (grade from 0).

    None if the rated documents don't hold two grades.
    """
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter()
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text", rows=BLOCK_ROWS):
                x = text_features(splitter, data, offsets)
                yield pa.RecordBatch.from_arrays([part.column(1).cast(pa.int32()), pa.array([r.tobytes() for r in x], pa.binary())],
                                                 names=["label", "x"])

    rows = labelled_sample(docs, ratings, most_labelled).select("text", "label").mapInArrow(run, "label int, x binary").toArrow()
    grade, x = rows["label"].to_numpy(), np.empty((len(rows), N_FEATURES), np.float32)
    for at, row in enumerate(rows["x"]):
        x[at] = np.frombuffer(row.as_buffer(), np.float32)
    del rows
    return fit_grades(x, grade, n_grades) if len(np.unique(grade)) > 1 else None


def graded_documents(docs: DataFrame, model: GradeModel | None, least_grade: int = 1) -> DataFrame:
    """Adds expected_grade and p_good, the probability of ``least_grade`` or more.

    Input columns of these names are replaced. Null and empty texts get grade 0 and
    probability 0. Without a model both are null.
    """
    docs = docs.drop("expected_grade", "p_good")
    if model is None:
        return docs.withColumns({c: F.lit(None).cast("double") for c in ("expected_grade", "p_good")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter()
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text", rows=BLOCK_ROWS):
                tails = model.tails(text_features(splitter, data, offsets)) * (np.diff(offsets) > 0)[:, None]
                yield with_columns(part, expected_grade=tails.sum(axis=1), p_good=tails[:, least_grade - 1])

    ship_code()
    return docs.mapInArrow(run, schema_with(docs, ["expected_grade", "p_good"], DoubleType()))
