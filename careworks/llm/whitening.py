"""Whitening of embeddings by spectral divide and conquer.

A polar decomposition of the covariance, shifted by a number between its
eigenvalues, has the sign of every shifted eigenvalue: half of it plus half
of the identity projects onto the space of the larger ones. Each of the two
spaces is cut again in the same way, down to single components. The polar
decompositions are made by QDWH, an inverse-free iteration of QR
decompositions with weights chosen from a bound of the smallest singular value.

Sums and second moments are formed in the tasks. Only matrices as wide as a
vector reach the driver, and go from there to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from careworks.llm.vectors import finite_vectors, whole_numbers

#: Added to each entry, so that typical ones are positive.
OFFSET = 100_000
COMPONENTS = 8
EPS = np.finfo(float).eps


def polar(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its sign, where no eigenvalue is zero."""
    n = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), EPS  # low: a bound of the smallest singular value
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        low = min(low * (a + b * square) / (1 + c * square), 1 - EPS)
        if moved < np.cbrt(EPS) and 1 - low < 1e-8:
            break
    return x


def split(matrix: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two spaces that the symmetric matrix maps into themselves, the larger eigenvalues first."""
    n = len(matrix)
    middle = np.trace(matrix) / n
    spread = np.linalg.norm(matrix - middle * np.eye(n)) / np.sqrt(n)
    for _ in range(50):
        # Some eigenvalues lie on either side of any shift this near to their mean.
        shift = middle + draw.uniform(-0.9, 0.9) * spread / np.sqrt(n)
        sign = polar(matrix - shift * np.eye(n))
        projector = (sign + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-10 * n:
            basis, _ = np.linalg.qr(projector @ draw.standard_normal((n, rank)))
            basis, _ = np.linalg.qr(projector @ basis, mode="complete")
            return basis[:, :rank], basis[:, rank:]
    return None


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix and their unit eigenvectors as columns."""
    draw, scale = np.random.default_rng(0), np.linalg.norm(matrix)
    done, open_spaces = [], [np.eye(len(matrix))] if len(matrix) else []
    while open_spaces:
        basis = open_spaces.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        level = np.trace(inner) / len(inner)
        equal = np.linalg.norm(inner - level * np.eye(len(inner))) <= 4 * EPS * scale  # any basis will do
        parts = None if equal else split(inner, draw)
        if parts is None:
            done.append(basis)
        else:
            open_spaces += [basis @ part for part in parts]
    vectors = np.hstack(done) if done else np.zeros((0, 0))
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def entry_sums(rows: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (whole_numbers(batch.column("vector"), width) + OFFSET).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, width)), pa.array([batch.num_rows, *sums.tolist()])],
                                             ["place", "total"])

    found = dict(rows.select("vector").mapInArrow(add, "place long, total long").groupBy("place")
                 .agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect())
    return int(found.get(-1, 0)), [int(found.get(k, 0)) for k in range(width)]


def second_moments(rows: DataFrame, width: int, n: int,
                   centred: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Mean product of each two columns of ``centred(vectors)``, added up in the tasks."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            values = centred(batch.column("vector"))
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["place", "total"])

    found = (rows.select("vector").mapInArrow(multiply, "place long, total double").groupBy("place")
             .agg(F.sum("total").alias("total")).toArrow())
    out = np.zeros(width * width)
    out[found["place"].to_numpy()] = found["total"].to_numpy()
    return out.reshape(width, width) / max(n, 1)


def squared_deviations(scaled: np.ndarray) -> list[int]:
    """Exact sum of squares of each row, however large."""
    if scaled.size and int(np.abs(scaled).max()) ** 2 * scaled.shape[1] < 1 << 63:
        return (scaled * scaled).sum(axis=1).tolist()
    return (scaled.astype(object) ** 2).sum(axis=1).tolist() if scaled.shape[1] else [0] * len(scaled)


def whitened(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    Rows whose vector is null or holds a null or an entry that is not finite
    are left out; shorter vectors count as ending in zeros. ``deviation`` is
    exact, and null where it needs more than 64 bits. Along a component
    without variance nothing can be whitened: there ``whitened`` is null.
    """
    spark = df.sparkSession
    rows, width = finite_vectors(df, key, vector)
    n, sums = entry_sums(rows, width)
    mean = np.array([s / n for s in sums]) if n else np.zeros(width)
    covariance = second_moments(rows, width, n, lambda v: whole_numbers(v, width) + OFFSET - mean)
    values, vectors = eigenvectors(covariance)
    values, vectors, trace = values[:components], vectors[:, :components], np.trace(covariance)
    shares = values / trace if trace else np.zeros(len(values))
    varied = int((values > width * EPS * trace).sum())  # the components behind these have no variance
    model = spark.sparkContext.broadcast(
        (np.array(sums, np.int64), mean, vectors[:, :varied] / np.sqrt(values[:varied]), shares))

    def project(vectors: pa.Array) -> np.ndarray:
        _, mean, scaled, _ = model.value
        return (whole_numbers(vectors, width) + OFFSET - mean) @ scaled

    error = float(np.abs(second_moments(rows, varied, n, project) - np.eye(varied)).max()) if varied else None

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, _, _, shares = model.value
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), len(shares))
            scores = np.full((batch.num_rows, len(shares)), np.nan)
            scores[:, :varied] = project(batch.column("vector"))
            squares = squared_deviations((whole_numbers(batch.column("vector"), width) + OFFSET) * n - sums)
            deviation = pa.array([value if value < 1 << 63 else None for value in squares], pa.int64())
            component = np.tile(np.arange(1, len(shares) + 1, dtype=np.int32), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(component), deviation.take(pa.array(row)),
                 pa.array(scores.ravel(), from_pandas=True), pa.array(shares[component - 1])],
                ["key", "component", "deviation", "whitened", "explained"])

    found = rows.select("key", "vector").mapInArrow(
        apply, f"key {dict(rows.dtypes)['key']}, component int, deviation long, whitened double, explained double")
    return found.select(F.col("key").alias(key), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        "explained", F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened leading components of every embedding."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
