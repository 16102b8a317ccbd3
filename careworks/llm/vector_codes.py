"""Compression of embeddings to one byte for each of their parts (product quantisation).

Each vector is cut into consecutive parts, and each part is replaced by the
nearest entry of its own codebook. Entries are the means of the parts they
stand for, found in a few rounds over all vectors. Everything is counted in
whole numbers and compared exactly, so reruns agree to the last digit.

The distances come from matrix products in floating point, which are fast.
They are exact because each number is first split into limbs: the products of
two columns of limbs add up to less than 2^53, and are put together as 64-bit
integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from careworks.llm.scratch import stored
from careworks.llm.vectors import finite_vectors, whole_numbers

PARTS, ENTRIES, ROUNDS = 4, 256, 4


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Parts of ``bits`` bits of each number, lowest first, with its sign."""
    sign, left, out = np.sign(numbers), np.abs(numbers), []
    while not out or left.any():
        out.append((sign * (left & (1 << bits) - 1)).astype(np.float64))
        left = left >> bits
    return out


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole numbers, as long as the result fits into 64 bits."""
    bits = (53 - int(a.shape[1]).bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    for i, low in enumerate(limbs(a, bits)):
        for j, other in enumerate(limbs(b, bits)):
            out += (low @ other.T).astype(np.int64) << bits * (i + j)
    return out


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, the first of equally near ones, and its squared distance."""
    distance = (entries * entries).sum(axis=1) - 2 * exact_products(parts, entries)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(parts)), best] + (parts * parts).sum(axis=1)


def part_means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; entries that stand for nothing stay as they are."""
    n_parts, n_entries, width = books.shape
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * n_entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            vectors = whole_numbers(batch.column("vector"), n_parts * width)
            for p, book in enumerate(shared.value):
                part = vectors[:, p * width:(p + 1) * width]
                slot = nearest(part, book)[0] + p * n_entries
                order = np.argsort(slot, kind="stable")
                first = np.flatnonzero(np.diff(slot[order], prepend=-1))
                counted = np.column_stack([part, np.ones(len(part), np.int64)])[order]
                total[slot[order][first]] += np.add.reduceat(counted, first, axis=0)
        used = np.flatnonzero(np.repeat(total[:, -1] > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["place", "total"])

    sums = (rows.select("vector").mapInArrow(add, "place long, total long").groupBy("place")
            .agg(F.sum("total").alias("total")).toArrow())
    total = np.zeros(n_parts * n_entries * (width + 1), np.int64)
    total[sums["place"].to_numpy()] = sums["total"].to_numpy()
    total = total.reshape(n_parts, n_entries, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)


def vector_codes(df: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """(key, label, code, error) of each vector, and the codebooks by part, entry and place.

    Rows whose vector is null or holds a null or an entry that is not finite
    are left out. Vectors that are shorter than others, or cannot be cut
    into ``PARTS`` equal parts, count as ending in zeros. Codebooks start from the
    vectors with the smallest keys, and have fewer entries if there are fewer
    vectors. ``code`` has two hexadecimal digits for each part.
    """
    rows, longest = finite_vectors(df, key, vector, label)
    width = -(-longest // PARTS)
    first = rows.orderBy(F.asc_nulls_last("key"), "vector").limit(ENTRIES).select("vector").toArrow()["vector"]
    start = whole_numbers(first.combine_chunks(), PARTS * width) if len(first) else np.zeros((0, PARTS * width), np.int64)
    books = start.reshape(len(start), PARTS, width).transpose(1, 0, 2)
    for _ in range(ROUNDS if books.size else 0):
        books = part_means(rows, books)
    shared = df.sparkSession.sparkContext.broadcast(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_numbers(batch.column("vector"), PARTS * width)
            found = [nearest(vectors[:, p * width:(p + 1) * width], book) for p, book in enumerate(shared.value)]
            codes = np.column_stack([best for best, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), pa.array([code.tobytes().hex() for code in codes]),
                 pa.array(sum(error for _, error in found))], ["key", "label", "code", "error"])

    types = dict(rows.dtypes)
    coded = rows.withColumnRenamed(label, "label").mapInArrow(
        assign, f"key {types['key']}, label {types[label]}, code string, error long")
    return coded, books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the errors of its label and a digest of the codebooks."""
    coded, books = vector_codes(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = stored(coded)
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "own_label")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("own_label")))
            .select(F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
