"""Near-duplicate documents by SimHash, found by meeting in the middle.

A text's fingerprint takes, bit by bit, the majority over the hashes of its
word shingles. Two fingerprints that differ in at most three bits agree up
to two bits in two thirds of their bits: one of three blocks can be left out
that holds a difference. Two such parts meet half-way, so every fingerprint
emits each part as it is and with every single bit flipped. Fingerprints
that share a variant are compared over all bits. Links join groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from careworks.llm.components import connected_components
from careworks.llm.scratch import stored
from careworks.llm.words import blocks

SHINGLE_WORDS, MAX_BITS, SEED = 3, 3, 42
#: Bits of the blocks of which one is left out.
BLOCKS = (range(0, 22), range(22, 43), range(43, 64))


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """Fingerprint of each text; zero without words. A-Z count as a-z."""
    hashes, counts = [], np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        words = text.lower().split()
        shingles = zip(*(words[i:] for i in range(min(SHINGLE_WORDS, len(words)))))
        own = list(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)))
        hashes += own
        counts[k] = len(own)
    out = np.zeros(len(texts), np.uint64)
    full = counts > 0
    if full.any():
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = (np.cumsum(counts) - counts)[full]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > counts[full][:, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def with_fingerprints(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, fingerprint) of each row, the fingerprint as a signed long."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            values = fingerprints(block.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist())
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(values.view(np.int64))],
                                             ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(add, f"key {dict(rows.dtypes)['key']}, fingerprint long")


def variants() -> list[tuple[int, int]]:
    """Bits to keep and bits to flip for each variant, as signed 64-bit numbers."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    out = []
    for left_out in BLOCKS:
        kept = [b for b in range(64) if b not in left_out]
        mask = sum(1 << b for b in kept)
        out += [(signed(mask), signed(flip)) for flip in (0, *(1 << b for b in kept))]
    return out


def verified_links(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of each key: each one with the smallest that it reaches inside its key.

    Both arrays are sorted by key. All members of a key are compared, yet a
    key returns fewer links than it has members.
    """
    left, right = [], []
    here = np.arange(len(keys))
    for gap in range(1, len(keys)):
        here = here[here < len(keys) - gap]
        here = here[keys[here] == keys[here + gap]]
        if not len(here):
            break
        near = here[np.bitwise_count((values[here] ^ values[here + gap]).view(np.uint64)) <= MAX_BITS]
        left.append(near)
        right.append(near + gap)
    if not left:
        return values[:0], values[:0]
    a, b, root = np.concatenate(left), np.concatenate(right), np.arange(len(keys))
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        np.minimum.at(root, root[a], least)
        root = root[root]
    moved = np.flatnonzero(root != np.arange(len(keys)))
    return values[moved], values[root[moved]]


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) of different fingerprints that connect all within ``MAX_BITS`` bits of each other.

    The fingerprints of one key are few however many documents share them:
    they agree in two thirds of their bits up to two.
    """
    emitted = distinct.select("fingerprint", F.explode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(flip)) for mask, flip in variants()))).alias("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy()])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on in the next batch
            yield links(keys[:whole], values[:whole])
            keys, values = keys[whole:], values[whole:]
        yield links(keys, values)

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = verified_links(keys, values)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (emitted.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id): the smallest ID of all documents that links lead to.

    Null and empty texts share the fingerprint zero and are linked like any
    others. Repeated rows return as often as they come. A group whose IDs are
    all null has a null component.
    """
    printed = stored(with_fingerprints(docs, key, text))
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("key").alias("least")))
    roots = connected_components(fingerprint_links(distinct))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    member = rooted.join(groups, "root").select("fingerprint", "component_id")
    return printed.join(member, "fingerprint").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", as_read: bool = False) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest ID.

    Of rows that share that ID one stays, and of a group without any ID one
    row. Rows are told apart by their place in a file: ``as_read`` says that
    ``docs`` is a table just as it was read from files; otherwise it is written first.
    """
    docs = docs if as_read else stored(docs)
    own_key = docs[key]
    places = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("line")]
    place = F.struct(own_key.isNull().alias("unnamed"), own_key.alias("key"), *places)  # rows without an ID last
    grouped = near_duplicates(docs.select(place.alias("place"), docs[text].alias("text")), "place", "text")
    kept = grouped.where("place = component_id").select("place.file", "place.line")
    return docs.select(F.struct("*").alias("row"), *places).join(kept, ["file", "line"], "left_semi").select("row.*")
