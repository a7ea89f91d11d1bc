"""Document quality by a vote of the most similar labelled documents.

Texts become vectors of byte-trigram frequencies, which a truncated singular value
decomposition of the labelled sample reduces to latent dimensions.  Every document is
compared exactly with every labelled vector, a block of rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from billfold.llm.arrays import BYTE_VALUES, NOT_SPACE, bound_batches, text_blocks, word_hashes, words

FEATURES = 2048
DIMENSIONS = 48
NEIGHBOURS = 15


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """One unit-length row per text: roots of trigram frequencies, and of repeated words."""
    for _, offsets, data in text_blocks(column, most_rows=512):
        n = len(offsets) - 1
        row = np.repeat(np.arange(n, dtype=np.int64) * (FEATURES + 1), np.diff(offsets))
        code = data.astype(np.uint32)
        code = (code[:-2] | code[1:-1] << 8 | code[2:] << 16) * np.uint32(2654435761) >> 21
        inside = row[:-2] == row[2:]
        counts = np.bincount(row[:-2][inside] + code[inside], minlength=n * (FEATURES + 1)).reshape(n, FEATURES + 1)
        start, end, rows = words(data, offsets, NOT_SPACE)
        hashes = word_hashes(data, start, end, BYTE_VALUES)
        again = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]]))])
        counts[:, FEATURES] = 4 * (again[rows[1:]] - again[rows[:-1]])
        roots = np.sqrt(counts, dtype=np.float32)
        yield roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """Labelled documents in latent space; ``votes`` are their labels."""

    mean: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray

    def place(self, rows: np.ndarray) -> np.ndarray:
        latent = (rows - self.mean) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among the nearest neighbours."""
        similar = self.place(rows) @ self.vectors.T
        k = min(NEIGHBOURS, similar.shape[1])
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0) + 1e-6
        share = (weight * self.votes[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(share, 0, 1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [v.astype(np.float16).tobytes() for rows in features(batch.column(1)) for v in rows]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["label", "vector"])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", sample: int = 4000,
) -> QualityModel:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ids and 0/1 labels; rows without either are ignored, and so are
    labels of documents that are not in ``docs``.  Without any, every score is 0.5.
    """
    bound_batches(docs.sparkSession)
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(sample)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (
        texts.join(F.broadcast(chosen), "id")
        .select("label", "text")
        .mapInArrow(_describe, "label double, vector binary")
        .collect()
    )
    if not rows:
        nothing = np.zeros((FEATURES + 1, DIMENSIONS), np.float32)
        return QualityModel(nothing[:, 0], nothing, nothing[:1], np.array([0.5]))
    x = np.stack([np.frombuffer(r.vector, np.float16) for r in rows]).astype(np.float32)
    order = np.lexsort(x[:, :8].T)  # whatever order the rows arrived in
    x, votes = x[order], np.array([r.label for r in rows])[order]
    mean = x.mean(axis=0)
    _, axes = np.linalg.eigh((x - mean).T @ (x - mean))
    model = QualityModel(mean, np.ascontiguousarray(axes[:, -DIMENSIONS:]), np.zeros((0, 0), np.float32), votes)
    model.vectors = model.place(x)
    return model


def quality_score(model: QualityModel, docs: DataFrame, text_col: str = "text") -> Column:
    """How likely each text has label 1, from 0 to 1.  A null text counts as an empty one."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            found = [shared.value.score(rows) for rows in features(texts)]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return arrow_udf(score, "double")(F.col(text_col))
