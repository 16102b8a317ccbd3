"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to two bytes, counted over
all its training texts. A byte's cost is its code length in the longest
context that has seen it, plus the escapes from longer ones. The counts are
frozen before scoring, so the whole tree becomes tables of code lengths
and a text's cost is a sum of look-ups. The cheapest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from careworks.llm.words import blocks, per_row

#: What is returned for texts without any letter.
UNDETERMINED = "und"
#: Text bytes whose contexts are counted together.
COUNT_BYTES = 16 << 20


def contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the two before it as one 24-bit number, and where each text begins and ends.

    Upper and lower case are one; a text begins as if after two spaces.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].astype(np.uint32)
    offsets = offsets - offsets[0]
    starts = offsets[:-1][np.diff(offsets) > 0]
    grams = data.copy()
    for shift in (8, 16):
        data = np.concatenate([[32], data[:-1]]).astype(np.uint32)[:len(data)]
        data[starts] = 32
        grams |= data << np.uint32(shift)
    return grams, offsets


def count_contexts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each language has each byte after each two bytes, over all texts that have a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes=COUNT_BYTES):
            coded = block.column("lang").dictionary_encode()
            ids = coded.indices.to_numpy(zero_copy_only=False)
            for k, name in enumerate(coded.dictionary.to_pylist()):
                grams = np.sort(contexts(block.column("text").filter(pa.array(ids == k)))[0])
                first = np.flatnonzero(np.diff(grams, prepend=np.uint32(0xFFFFFFFF)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(first), pa.string()), pa.array(grams[first].astype(np.int32)),
                     pa.array(np.diff(first, append=len(grams)))], ["lang", "gram", "n"])

    return (docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
            .mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


@dataclass
class ContextModel:
    """Code lengths in bits, one column per language.

    ``seen`` lists the three-byte sequences of any language and ``exact``
    their last byte's cost. ``lower`` is the cost of a byte after one byte,
    and ``escape`` that of leaving a two-byte context.
    """

    languages: list[str]
    seen: np.ndarray
    exact: np.ndarray
    lower: np.ndarray
    escape: np.ndarray

    def index(self) -> np.ndarray:
        """Position in ``exact`` of every three-byte sequence, the number of positions if not seen."""
        index = np.full(1 << 24, len(self.seen), np.int32)
        index[self.seen] = np.arange(len(self.seen))
        return index

    def costs(self, texts: pa.Array, index: np.ndarray) -> np.ndarray:
        """Code length of each text under each language."""
        grams, offsets = contexts(texts)
        place = index[grams]
        new = np.flatnonzero(place == len(self.seen))
        place[new] = 0
        out = np.empty((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            bits = self.exact[k][place] if len(self.seen) else np.zeros(len(place), np.float32)
            bits[new] = self.escape[k][grams[new] >> 8] + self.lower[k][grams[new] & 0xFFFF]
            out[:, k] = per_row(bits.astype(np.float64), offsets)
        return out


def frozen(counts: pa.Table) -> ContextModel:
    """Turn counted contexts into code lengths.

    A context that saw ``n`` bytes, ``d`` of them different, gives a byte
    seen ``k`` times the chance k / (n + d) and an escape d / (n + d).
    """
    languages = sorted(set(counts["lang"].to_pylist()))
    names, grams, n = np.array(counts["lang"].to_pylist()), counts["gram"].to_numpy(), counts["n"].to_numpy()
    seen = np.unique(grams)
    exact, lowers, escapes = [], [], []

    def level(times: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Costs from a table of counts (context, byte) and the costs one level below it; and the escapes."""
        total, kinds = times.sum(axis=1, keepdims=True), (times > 0).sum(axis=1, keepdims=True)
        escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0)
        return np.where(times > 0, -np.log2(np.maximum(times, 1) / np.maximum(total + kinds, 1)), escape + below), escape

    for name in languages:
        own, times = grams[names == name], n[names == name].astype(np.float64)
        pairs = np.bincount(own & 0xFFFF, times, 1 << 16).reshape(256, 256)
        lower, _ = level(pairs, level(pairs.sum(axis=0, keepdims=True), np.full((1, 256), 8.0))[0])
        total, kinds = np.bincount(own >> 8, times, 1 << 16), np.bincount(own >> 8, minlength=1 << 16)
        escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0)
        cost = escape[seen >> 8] + lower.ravel()[seen & 0xFFFF]
        cost[np.searchsorted(seen, own)] = -np.log2(times / (total + kinds)[own >> 8])
        for table, values in ((exact, cost), (lowers, lower.ravel()), (escapes, escape)):
            table.append(values.astype(np.float32))
    return ContextModel(languages, seen, np.array(exact), np.array(lowers), np.array(escapes))


def identify(docs: DataFrame, model: ContextModel, carry: list[str], text: str = "text") -> DataFrame:
    """The columns ``carry`` of each row with its language and that language's share of the chances.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if no language was learned. Ties go to the first language by name.
    """
    rows = docs.select(*carry, F.col(text).alias("read_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        index = known.index()
        names = np.array([*known.languages, UNDETERMINED], object)
        for block in blocks(batches, "read_text"):
            texts = block.column("read_text")
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, chance = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if known.languages:
                costs = known.costs(texts, index)
                least = costs.min(axis=1, keepdims=True)
                best = np.where(letters, costs.argmin(axis=1), best)
                chance = np.where(letters, 1 / np.exp2(np.maximum(least - costs, -1000)).sum(axis=1), 0)
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], pa.array(names[best], pa.string()),
                                              pa.array(chance)], [*carry, "lang_pred", "score"])

    return rows.mapInArrow(predict, f"{kept}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the four fifths that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = frozen(count_contexts(docs.where(~held_out)).toArrow())
    return identify(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"])
