"""Removal of passages that an earlier document already has, down to ``WINDOW`` words.

Every window of ``WINDOW`` words stands for its exact word sequence. Its
anchor is the smallest hash among its runs of ``ANCHOR`` words, so equal
windows have equal anchors, and neighbouring windows mostly share one. The
documents send one row per anchor, with the hash of each window it stands
for, and meet the other holders of that anchor there. Of windows that
several texts of a block hold, only the earliest document's is sent: what a
third of all documents quote is one row per block.

A phrase that very many documents use in different surroundings would bring
all their windows to one anchor. A sample of the documents shows which
anchors are that common; their windows meet by the whole window instead. The
sample decides only where windows meet, never which ones are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from careworks.llm.scratch import named
from careworks.llm.words import SPACE, Words, blocks, covered, mixed, rolling

#: Words of the shortest passage that counts as repeated, and of its anchor.
WINDOW, ANCHOR = 13, 3
#: One document in so many is sampled for common anchors; rows there that make one common; most anchors listed (8 bytes each).
SAMPLED, COMMON_ROWS, MAX_COMMON = 64, 100, 1_000_000
_WORD = re.compile(rf"[{SPACE}]*[^{SPACE}]+")


def anchors(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest hash of ``ANCHOR`` consecutive words within the window at each start."""
    least = rolling(hashes, ANCHOR)
    span = 1
    while span < WINDOW - ANCHOR + 1:
        step = min(span, WINDOW - ANCHOR + 1 - span)
        least = np.minimum(least[:len(least) - step], least[step:])
        span += step
    return least[starts]


def runs(rows: np.ndarray, places: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each stretch of consecutive places with equal other values."""
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.diff(places) != 1
    for values in (rows, *same):
        cut |= values[1:] != values[:-1]
    first = np.concatenate([[0], np.flatnonzero(cut) + 1])
    return first, np.diff(first, append=len(rows))


def packed(anchor: np.ndarray, key: np.ndarray, start: np.ndarray, length: np.ndarray,
           codes: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(key), pa.array(start.astype(np.int32)),
         pa.array(length.astype(np.int32)), codes], ["anchor", "key", "start", "windows", "codes"])


def send_windows(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of windows per anchor; rows without codes are windows already found to be repeated.

    Windows with one of the ``common`` anchors are anchored by their own hash.
    """
    for block in blocks(batches):
        block = block.take(pc.sort_indices(block.column("key")))
        keys = block.column("key").to_numpy()
        words = Words(block.column("text"))
        hashes = words.hashes()
        windows, starts = words.windows(WINDOW, hashes)
        if not len(starts):
            continue
        row = words.row()[starts]
        order = np.argsort(windows, kind="stable")
        new = np.concatenate([[True], windows[order][1:] != windows[order][:-1]])
        earliest = np.empty(len(order), np.int64)
        earliest[order] = keys[row[order[new]]][np.cumsum(new) - 1]
        own, place = keys[row], starts - words.first[row]
        repeated = np.flatnonzero(own > earliest)
        first, length = runs(row[repeated], place[repeated])
        first = repeated[first]
        yield packed(mixed(windows[first]), own[first], place[first], length, pa.nulls(len(first), pa.binary()))
        sent = np.flatnonzero(own == earliest)
        anchor = anchors(hashes, starts)
        anchor = np.where(np.isin(anchor, common), mixed(windows), anchor)
        first, length = runs(row[sent], place[sent], anchor[sent])
        codes = pa.Array.from_buffers(pa.binary(), len(first), [
            None, pa.py_buffer((8 * np.append(first, len(sent))).astype(np.int32)),
            pa.py_buffer(windows[sent].astype("<u8").tobytes())])
        first = sent[first]
        yield packed(anchor[first], own[first], place[first], length, codes)


def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that a smaller key has, from rows sorted by anchor."""
    held, last = [], None  # rows of the anchor that may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column("anchor").to_numpy()
        if anchor[-1] != last:
            whole = int(np.searchsorted(anchor, anchor[-1]))
            yield compare(pa.concat_batches([*held, batch.slice(0, whole)]))
            held, last, batch = [], anchor[-1], batch.slice(whole)
        held.append(batch)
    if held:
        yield compare(pa.concat_batches(held))


def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Repeated runs among rows that hold all rows of their anchors."""
    anchor = rows.column("anchor").to_numpy()
    alike = anchor[1:] == anchor[:-1]
    shared = np.append(alike, False) | np.insert(alike, 0, False) if len(anchor) else np.zeros(0, bool)
    coded = rows.column("codes").is_valid().to_numpy(zero_copy_only=False)
    found = [rows.filter(pa.array(~coded)).select(["key", "start", "windows"])]
    rows = rows.filter(pa.array(shared & coded))
    if rows.num_rows:
        length = rows.column("windows").to_numpy()
        row = np.repeat(np.arange(len(length)), length)
        code = np.frombuffer(b"".join(rows.column("codes").to_pylist()), "<u8")
        key = rows.column("key").to_numpy()[row]
        place = rows.column("start").to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        window = mixed(rows.column("anchor").to_numpy().view(np.uint64)[row]) + code
        order = np.lexsort((key, window))
        new = np.concatenate([[True], window[order][1:] != window[order][:-1]])
        earliest = np.empty(len(order), np.int64)
        earliest[order] = key[order[new]][np.cumsum(new) - 1]
        repeated = np.flatnonzero(key > earliest)
        first, length = runs(row[repeated], place[repeated])
        found.append(pa.RecordBatch.from_arrays(
            [pa.array(key[repeated[first]]), pa.array(place[repeated[first]].astype(np.int32)),
             pa.array(length.astype(np.int32))], ["key", "start", "windows"]))
    return pa.Table.from_batches(found).combine_chunks().to_batches()[0] if sum(f.num_rows for f in found) else found[0]


SENT = "anchor long, key long, start int, windows int, codes binary"


def common_anchors(rows: DataFrame) -> np.ndarray:
    """Anchors that very many documents share, the most frequent first, from a sample of (key, text) rows."""
    sample = rows.where(F.pmod(F.xxhash64("key"), F.lit(SAMPLED)) == 0)
    found = (sample.mapInArrow(lambda batches: send_windows(batches, np.zeros(0, np.uint64)), SENT)
             .where("codes is not null").groupBy("anchor").count().where(F.col("count") >= COMMON_ROWS)
             .orderBy(F.desc("count"), "anchor").limit(MAX_COMMON).select("anchor").toArrow())
    return found["anchor"].to_numpy().view(np.uint64)


def repeated_windows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, start, windows): stretches of windows that also start in a document with a smaller key."""
    rows = docs.select(named(docs, key).cast("long").alias("key"), named(docs, text).alias("text")).where("key is not null")
    common = docs.sparkSession.sparkContext.broadcast(common_anchors(rows))
    return (rows.mapInArrow(lambda batches: send_windows(batches, common.value), SENT)
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(meet, "key long, start int, windows int"))


@F.arrow_udf(BinaryType())
def compressed(texts: pa.Array) -> pa.Array:
    """Each text as zstd, which takes about two thirds of the room that Spark's own compression leaves it."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([None if text is None else pack(text) for text in texts.cast(pa.large_binary()).to_pylist()],
                    pa.binary())


def with_repeats(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``docs`` with ``repeats``, a list of stretches or null.

    ``rest`` holds all columns but the text, and ``packed`` the compressed text.
    """
    found = (repeated_windows(docs, key, text).groupBy("key")
             .agg(F.collect_list(F.struct("start", "windows")).alias("repeats")))
    rest = [named(docs, c) for c in docs.columns if c != text]
    rows = docs.select(F.struct(*rest).alias("rest"), compressed(named(docs, text)).alias("packed"),
                       named(docs, key).cast("long").alias("own_key"))
    return rows.join(found, rows["own_key"] == found["key"], "left").select("rest", "packed", "repeats")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes | None], list]]:
    """(rest, texts, repeats) of a few megabytes of compressed texts at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    for block in blocks(batches, "packed"):
        texts = [None if packed is None else unpack(packed) for packed in block.column("packed").to_pylist()]
        yield block.column("rest"), texts, block.column("repeats").to_pylist()


def repeated_places(repeats: list[dict] | None, n_words: int) -> np.ndarray:
    """Which of a text's words lie in a repeated window."""
    starts = [np.arange(r["start"], r["start"] + r["windows"]) for r in repeats or ()]
    starts = np.unique(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    return covered(starts[starts <= n_words - WINDOW], WINDOW, n_words)


def cut(text: str, repeats: list[dict] | None) -> str:
    """The text without its repeated words and the space before them."""
    if not repeats:
        return text
    words = [match.span() for match in _WORD.finditer(text)]
    gone = repeated_places(repeats, len(words))
    kept = "".join(text[a:b] for (a, b), out in zip(words, gone) if not out)
    return kept.lstrip(" \t\n\v\f\r") if len(gone) and gone[0] else kept


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the passages that a document with a smaller ID has.

    A word goes if any window of ``WINDOW`` words that covers it also starts
    in a document with a smaller ID, judged on the texts as they came in. A
    document of which nothing is left goes too; null and wordless texts
    stay. IDs are whole numbers; rows without one are neither changed nor
    searched, and rows that share one lose the places found in any of them.
    """
    rows = with_repeats(docs, key, text)
    fields = rows.schema["rest"].dataType.fields

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rest, texts, repeats in unpacked(batches):
            left = [None if t is None else cut(t.decode(), r) for t, r in zip(texts, repeats)]
            stays = [not r or bool(t) for t, r in zip(left, repeats)]
            yield pa.RecordBatch.from_arrays([rest, pa.array(left, pa.string())],
                                             ["rest", "text"]).filter(pa.array(stays, pa.bool_()))

    left = rows.mapInArrow(apply, StructType([StructField("rest", StructType(fields)), StructField("text", StringType())]))
    return left.select(*(F.col("text").alias(c) if c == text else F.col("rest")[c].alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rest, texts, repeats in unpacked(batches):
            out = []
            for text, found in zip(texts, repeats):
                words = (text or b"").split()
                gone = repeated_places(found, len(words)) if found else None
                kept = words if gone is None else [word for word, g in zip(words, gone.tolist()) if not g]
                out.append((len(words), len(words) - len(kept), sha256(b" ".join(kept)).hexdigest()))
            n_words, n_removed, digests = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [rest.field("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return with_repeats(docs, "doc_id", "text").mapInArrow(
        digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
