"""K-means over embeddings with an approximation file that spares most distances.

Components are whole numbers.  Each is also coded by one of 16 cells of its
dimension, two dimensions to a byte.  For every centroid, tables give the least
and the greatest squared distance that two coded components can add, so 32
lookups bound a vector's distance.  Only where the bounds of several centroids
overlap are the components themselves compared.  The result is that of plain
k-means, whatever the cells.

Centroids are exact: sums of components are kept as whole numbers of any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.llm.rows import stored

CELLS = 16  # for each dimension
SPREAD = 2.5  # inner cells cover this many standard deviations around a dimension's mean
LARGEST = 1 << 27  # components beyond would give distances that no 64-bit number holds
CHUNK = 4096  # vectors handled at a time


def whole_vectors(vectors: DataFrame, dimensions: int, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``(vec_id, vector)``, the components multiplied by ``scale``, rounded down and joined as 32-bit numbers.

    Vectors are left out that are null, have another number of components, or
    hold a null, a number that is not finite, or one beyond ``LARGEST`` when scaled.
    """
    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held = b["vector"].filter(b["fits"])
            values = np.floor(held.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions) * scale)
            fits = (np.abs(values) < LARGEST).all(1)  # false for a number that is not finite
            rows = values[fits].astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [b["vec_id"].filter(b["fits"]).filter(pa.array(fits)), _binary(rows)], ["vec_id", "vector"])

    vector = F.col(vector_col).cast("array<double>")
    fits = F.coalesce((F.size(vector) == dimensions) & ~F.exists(vector, lambda x: x.isNull()), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector"), fits.alias("fits"))
    return rows.mapInArrow(convert, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, vector binary")


def _binary(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    size = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _matrix(values: pa.Array, kind: str) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(len(values), -1)


class Cells:
    """The cells of every dimension: ``low`` and ``high`` hold the least and greatest component in each."""

    def __init__(self, stats: np.ndarray):
        """``stats`` has one row for each dimension: least and greatest component, mean and standard deviation."""
        least, most, mean, deviation = stats.T
        steps = np.linspace(-SPREAD, SPREAD, CELLS - 1)
        self.edges = np.floor(mean[:, None] + deviation[:, None] * steps).astype(np.int64)  # the first component of each next cell
        self.low = np.column_stack([least, self.edges]).astype(np.int64)
        self.high = np.column_stack([self.edges - 1, most]).astype(np.int64)

    def code(self, vectors: np.ndarray) -> np.ndarray:
        """The cells of all components, two dimensions to a byte."""
        cells = np.column_stack([np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, vectors.T)])
        return (cells[:, 0::2] * CELLS + cells[:, 1::2]).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest squared distance that each byte of a code adds, by byte, code and centroid."""
        below, above = self.low[None] - centroids[:, :, None], centroids[:, :, None] - self.high[None]
        least = np.maximum(np.maximum(below, above), 0) ** 2
        most = np.maximum(np.abs(below), np.abs(above)) ** 2

        def paired(by_cell: np.ndarray) -> np.ndarray:
            pairs = by_cell[:, 0::2, :, None] + by_cell[:, 1::2, None, :]
            return np.ascontiguousarray(pairs.reshape(len(centroids), -1, CELLS * CELLS).transpose(1, 2, 0))
        return paired(least), paired(most)


def nearest(codes: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The number of the nearest centroid of each vector, the smallest of equally near ones."""
    least, most = (sum(table[k][codes[:, k]] for k in range(codes.shape[1])) for table in tables)
    open_to = least <= most.min(1, keepdims=True)
    found = open_to.argmax(1)
    unsure = np.flatnonzero(open_to.sum(1) > 1)
    row, centroid = np.nonzero(open_to[unsure])
    exact = np.full((len(unsure), len(centroids)), np.iinfo(np.int64).max)
    for start in range(0, len(row), CHUNK):
        r, c = row[start:start + CHUNK], centroid[start:start + CHUNK]
        exact[r, c] = ((vectors[unsure[r]] - centroids[c]) ** 2).sum(1)
    found[unsure] = exact.argmin(1)
    return found


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: float = 256.0, seed: int = 2,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector (see ``whole_vectors``): its cluster and how tight clusters are.

    Columns: ``vec_id``, ``cluster``, ``distance`` (squared, to the final
    centroid), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid`` (its components).  The first
    centroids are the vectors whose ids have the smallest salted digests; with
    fewer vectors, there are as many clusters as vectors.  Equal vectors share a
    cluster.  Rows with null or repeated ids count like any other.  No usable
    vectors give no rows.  ``dimensions`` must be even.
    """
    whole = stored(whole_vectors(vectors, dimensions, scale, id_col, vector_col), "whole-vectors")
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([np.frombuffer(r["vector"], "<i4") for r in first], np.int64).reshape(-1, dimensions)
    if not first:
        return _described(whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids)
    cells = Cells(_statistics(whole, dimensions))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, _binary(cells.code(_matrix(b["vector"], "<i4")))], ["vec_id", "vector", "code"])

    coded = stored(whole.mapInArrow(encode, f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, vector binary, code binary"), "vector-codes")
    for _ in range(rounds):
        centroids = _means(coded, cells, centroids)
    return _described(stored(_assigned(coded, cells, centroids), "clusters"), centroids)


def _statistics(whole: DataFrame, dimensions: int) -> np.ndarray:
    """Least and greatest component, mean and standard deviation of every dimension, over all vectors."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                v = _matrix(b["vector"], "<i4").astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    np.arange(dimensions), v.min(0), v.max(0), v.sum(0), (v * v).sum(0), np.full(dimensions, float(len(v))))], list("dabstn"))

    parts = whole.select("vector").mapInArrow(measure, "d long, a double, b double, s double, t double, n double")
    rows = parts.groupBy("d").agg(F.min("a"), F.max("b"), F.sum("s"), F.sum("t"), F.sum("n")).orderBy("d").collect()
    _, least, most, total, squares, n = np.array(rows, float).T
    return np.column_stack([least, most, total / n, np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0))])


def _means(coded: DataFrame, cells: Cells, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each cluster's mean, rounded down; an empty cluster keeps its centroid."""
    clusters, dimensions = centroids.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, sums = cells.tables(centroids), np.zeros((clusters, dimensions + 1), np.int64)
        for b in batches:
            for start in range(0, b.num_rows, CHUNK):
                part = b.slice(start, CHUNK)
                vectors = _matrix(part["vector"], "<i4").astype(np.int64)
                found = nearest(_matrix(part["code"], np.uint8), vectors, centroids, tables)
                order = np.argsort(found, kind="stable")
                held, starts, n = np.unique(found[order], return_index=True, return_counts=True)
                sums[held, :-1] += np.add.reduceat(vectors[order], starts)
                sums[held, -1] += n
        cluster, part = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(part), pa.array(sums[cluster, part])], ["cluster", "part", "sum"])

    parts = coded.select("vector", "code").mapInArrow(add_up, "cluster long, part long, sum long")
    sums = {(r[0], r[1]): int(r[2]) for r in parts.groupBy("cluster", "part").agg(F.sum(F.col("sum").cast("decimal(38,0)"))).collect()}
    after = centroids.copy()
    for k in range(clusters):
        if n := sums.get((k, dimensions)):
            after[k] = [sums.get((k, d), 0) // n for d in range(dimensions)]
    return after


def _assigned(coded: DataFrame, cells: Cells, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = cells.tables(centroids)
        for b in batches:
            for start in range(0, b.num_rows, CHUNK):
                part = b.slice(start, CHUNK)
                vectors = _matrix(part["vector"], "<i4").astype(np.int64)
                found = nearest(_matrix(part["code"], np.uint8), vectors, centroids, tables)
                yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(found.astype(np.int32)), pa.array(((vectors - centroids[found]) ** 2).sum(1))],
                                                 ["vec_id", "cluster", "distance"])

    return coded.mapInArrow(assign, f"vec_id {coded.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def _described(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assigned vectors with the figures of their cluster, a table of one row for each."""
    spark = assigned.sparkSession
    sums = assigned.groupBy(F.col("cluster").alias("_cluster")).agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # one row for each cluster
    listed = spark.createDataFrame([(k, c.tolist()) for k, c in enumerate(centroids)], "_number int, centroid array<long>")
    figures = sums.join(listed, F.col("_cluster") == F.col("_number")).drop("_number")
    return assigned.join(F.broadcast(figures), F.col("cluster") == F.col("_cluster")).drop("_cluster")


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding with its cluster of forty, and a digest of the cluster's centroid."""
    return cluster(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")).withColumn(
        "centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
