"""k-means over integer vectors, exact to the last unit and the same on every cluster size.

Vectors are scaled and floored to integers, so sums and squared distances have no
rounding and do not depend on the order of the rows.  Each vector is stored with its
leading principal coordinates and the length of what they leave out.  The distance in
those coordinates plus the squared difference of the two lengths is never more than the
true squared distance; centroids whose bound exceeds a distance already known are ruled
out by a product of small matrices, and only the others are compared in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from billfold.llm.arrays import bound_batches
from billfold.llm.components import saved

# Leading coordinates stored with every vector.
LEADING = 12
# Scaled components must stay below this for squared distances to fit 64 bits.
LARGEST = 1 << 27
# Share of the lengths by which rounding may lift a bound above the true distance.
SLACK = 1e-9

STORED = "id {id}, whole array<int>, leading array<double>, rest double"


@dataclass
class Clusters:
    """``vectors`` (id, cluster, distance) and the centroids they were measured against."""

    vectors: DataFrame
    centroids: np.ndarray


def _matrix(lists: pa.ListArray, width: int, kind: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(kind)


def _rotate(whole: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates along the axes, and the length of what is left."""
    exact = whole.astype(float)
    leading = exact @ axes
    return leading, np.sqrt(np.maximum((exact**2).sum(axis=1) - (leading**2).sum(axis=1), 0))


def nearest(
    whole: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (of equal ones the first) and its squared distance."""
    to_leading, to_rest = _rotate(centroids, axes)
    own, other = (leading**2).sum(axis=1)[:, None], (to_leading**2).sum(axis=1)
    bound = own + other - 2 * leading @ to_leading.T + (rest[:, None] - to_rest) ** 2
    bound -= SLACK * (own + other + rest[:, None] ** 2 + to_rest**2)
    guess = bound.argmin(axis=1)
    known = ((whole - centroids[guess]) ** 2).sum(axis=1)
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    rows, columns = np.nonzero(bound <= known[:, None])
    distance[rows, columns] = ((whole[rows] - centroids[columns]) ** 2).sum(axis=1)
    distance[np.arange(len(whole)), guess] = known
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(whole)), cluster]


def _stored(axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = _rotate(_matrix(batch.column("whole"), len(axes), np.int64), axes)
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * axes.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(leading.ravel())), pa.array(rest)],
                ["id", "whole", "leading", "rest"],
            )

    return rotate


def _summed(centroids: np.ndarray, axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Members and component sums of each cluster, over one partition."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            whole = _matrix(batch.column("whole"), len(axes), np.int64)
            cluster, _ = nearest(whole, *_rotated(batch.column("leading"), batch.column("rest"), axes), centroids, axes)
            np.add.at(sums, cluster, whole)
            members += np.bincount(cluster, minlength=len(centroids))
        some = np.flatnonzero(members)
        totals = [[int(members[i]), *sums[i].tolist()] for i in some]
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), pa.array(totals, pa.list_(pa.int64()))], ["cluster", "sums"]
        )

    return add


def _rotated(leading: pa.ListArray, rest: pa.Array, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _matrix(leading, axes.shape[1], float), rest.to_numpy(zero_copy_only=False)


def integer_vectors(vectors: DataFrame, width: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, whole): usable vectors with every component multiplied by ``scale`` and rounded down."""
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector_col) == width) & F.forall(
        F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / scale)
    )
    return vectors.where(usable).select(F.col(id_col).alias("id"), scaled.cast("array<int>").alias("whole"))


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    *,
    rounds: int = 3,
    width: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clusters:
    """Group vectors of ``width`` components around ``k`` centroids.

    The first centroids are the vectors whose ids, behind the seed, have the least SHA-256.
    Each round assigns every vector to its nearest centroid, of equally near ones the
    first, and moves a centroid to the mean of its vectors, rounded down; one without
    vectors stays.  At last all vectors are assigned once more.

    Vectors that are null, of another width, or have a null, non-finite or huge component
    (2^27 or more once scaled) belong to no cluster and are left out.  Repeated rows count
    each.  With fewer than ``k`` usable vectors there are fewer centroids; without any, no
    rows and no centroids.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    usable = integer_vectors(vectors, width, scale, id_col, vector_col)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = usable.select(drawn.alias("drawn"), "whole").orderBy("drawn", "whole").limit(k).collect()
    centroids = np.array([row["whole"] for row in first], np.int64).reshape(-1, width)
    axes = np.eye(width)[:, : min(LEADING, width)]
    if len(first) > 1:
        features = usable.select(array_to_vector(F.col("whole").cast("array<double>")).alias("features"))
        axes = PCA(k=axes.shape[1], inputCol="features", outputCol="leading").fit(features).pc.toArray()
    kind = vectors.schema[id_col].dataType.simpleString()
    stored = saved(usable.mapInArrow(_stored(axes), STORED.format(id=kind)))

    for _ in range(rounds if len(first) else 0):
        sums = stored.mapInArrow(_summed(centroids, axes), "cluster int, sums array<bigint>")
        total = sums.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("sum"))
        found = np.zeros((len(centroids), width + 1), np.int64)
        for row in total.collect():  # one value for each component of a centroid
            found[row["cluster"], row["pos"]] = row["sum"]
        filled = found[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = found[filled, 1:] // found[filled, :1]

    def assign(parts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for whole, leading, rest in parts:
            cluster, distance = nearest(
                _matrix(whole, width, np.int64), *_rotated(leading, rest, axes), centroids, axes
            )
            yield pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    at = arrow_udf(assign, "cluster int, distance bigint")("whole", "leading", "rest")
    placed = stored.select("id", at.alias("at")).select(F.col("id").alias(id_col), "at.cluster", "at.distance")
    return Clusters(saved(placed), centroids)
