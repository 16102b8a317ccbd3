"""Benchmark decontamination by greedy string tiling.

Documents that share a run of ``MIN_TILE`` words with a benchmark item are
tiled with that item: the longest common runs whose words are still free
are marked again and again, found by a rolling hash whose length is halved
once nothing as long is left. Tiles may lie in any order, so a passage whose
sentences were rearranged is still covered. A document is contaminated if
the tiles cover enough of an item's words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from careworks.llm.vocabulary import Vocabulary, plain_words, shingle_keys
from careworks.llm.words import Words, blocks

#: Shortest tile in words, and the share of an item's words that makes a leak.
MIN_TILE, MIN_COVERAGE = 5, 0.5
#: Characters of benchmark text that one scan of the documents looks for.
BLOCK_CHARS = 8_000_000
_MODULUS, _BASE = (1 << 61) - 1, 1_000_003


def window_hashes(numbers: list[int], free: list[bool], length: int) -> Iterator[tuple[int, int]]:
    """Start and Karp-Rabin hash of each window of ``length`` free words."""
    value = run = 0
    drop = pow(_BASE, length, _MODULUS)
    for end, number in enumerate(numbers):
        if not free[end]:
            value = run = 0
            continue
        value = (value * _BASE + number + 2) % _MODULUS
        run += 1
        if run > length:
            value = (value - (numbers[end - length] + 2) * drop) % _MODULUS
        if run >= length:
            yield end - length + 1, value


def tiles(item: list[int], text: list[int], least: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs as (start in item, start in text, length), longest first.

    No common run of ``least`` free words is left. A run that a longer tile
    cuts short is measured again and waits for its turn with what it has left.
    """
    free_item, free_text, found = [True] * len(item), [number >= 0 for number in text], []

    def run_length(own: int, start: int) -> int:
        size, most = 0, min(len(item) - own, len(text) - start)
        while (size < most and free_item[own + size] and free_text[start + size]
               and item[own + size] == text[start + size]):
            size += 1
        return size

    def whole_runs(at: dict[int, list[int]]) -> Iterator[tuple[int, int, int]]:
        """Common runs as (-length, start in item, start in text), each from its first word only."""
        last_start, last, begin = -1, None, {}
        for start, value in window_hashes(text, free_text, length):
            if value in at:
                last = last if last_start == start - 1 else None
                if (last, value) not in begin:
                    before = set(at.get(last, ()))
                    begin[last, value] = [own for own in at[value] if own - 1 not in before]
                yield from ((-run_length(own, start), own, start) for own in begin[last, value])
            last_start, last = start, value

    def free_runs(own: int, start: int, size: int) -> Iterator[tuple[int, int, int]]:
        """What earlier tiles have left of a common run."""
        begin = 0
        for k in range(size + 1):
            if k == size or not (free_item[own + k] and free_text[start + k]):
                if k - begin >= length:
                    yield begin - k, own + begin, start + begin
                begin = k + 1

    length = max(least, len(item))
    while True:
        at = defaultdict(list)
        for start, value in window_hashes(item, free_item, length):
            at[value].append(start)
        matches = [run for run in (whole_runs(at) if at else ()) if -run[0] >= length]
        heapify(matches)
        while matches:
            size, own, start = longest = heappop(matches)
            left = list(free_runs(own, start, -size))
            if left != [longest]:
                for run in left:
                    heappush(matches, run)
                continue
            free_item[own:own - size] = free_text[start:start - size] = [False] * -size
            found.append((own, start, -size))
        if length == least:
            return found
        length = max(least, length // 2)


class SeedIndex:
    """Every run of ``MIN_TILE`` words in the items, to find the items that a text may leak."""

    def __init__(self, texts: list[np.ndarray]):
        keys = [shingle_keys(text, MIN_TILE) for text in texts]
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.width = self.lengths.max(initial=0) + MIN_TILE  # keeps the places of different items apart
        places = [k * self.width + np.arange(len(own)) for k, own in enumerate(keys)]
        seeds, places = (np.concatenate(parts) if parts else np.zeros(0, kind)
                         for parts, kind in ((keys, np.uint64), (places, np.int64)))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.places = seeds[order], places[order]

    def candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Items of which the given seeds of one text cover at least ``MIN_COVERAGE``.

        All words of a tile lie in shared seeds, so no other item can be
        leaked. A phrase that many items and texts have costs no tiling.
        """
        seeds = np.unique(seeds)
        ranges = zip(np.searchsorted(self.seeds, seeds), np.searchsorted(self.seeds, seeds, "right"))
        place = np.sort(np.concatenate([self.places[a:b] for a, b in ranges]))
        items, first = np.unique(place // self.width, return_index=True)
        covered = np.add.reduceat(np.minimum(np.diff(place, append=place[-1] + MIN_TILE), MIN_TILE), first)
        return items[covered >= MIN_COVERAGE * self.lengths[items]]


def leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
          item_text: str = "text") -> DataFrame:
    """Contaminated documents with each item they leak: (key, item, tiled_words, coverage).

    Case and punctuation around words do not count. Null and empty texts,
    and items of fewer than ``MIN_TILE`` words, match nothing. The items are
    looked for in blocks of bounded size, each in one scan of all documents.
    Repeated rows return once each.
    """
    known = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    chars = known.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = chars // BLOCK_CHARS + 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = None
    for k in range(n_blocks):
        block = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k).toArrow()
        part = scan(rows, block, dict(rows.dtypes)["key"], dict(known.dtypes)["item"])
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"key": key, "item": item_key})


def scan(rows: DataFrame, items: pa.Table, key_type: str, item_type: str) -> DataFrame:
    """Leaks of one block of items."""
    shared = rows.sparkSession.sparkContext.broadcast(
        (items["item"].to_pylist(), Vocabulary([plain_words(text) for text in items["text"].to_pylist()])))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vocabulary = shared.value
        index = SeedIndex(vocabulary.texts)
        for block in blocks(batches):
            numbers, row, _ = vocabulary.read(Words(block.column("text")))
            keys = shingle_keys(numbers, MIN_TILE)
            hits = np.flatnonzero(keys)
            hits = hits[np.isin(keys[hits], index.seeds) & (row[hits] == row[hits + MIN_TILE - 1])]
            in_row, start = np.unique(row[hits], return_index=True)
            pairs = [(r, item) for r, seeds in zip(in_row.tolist(), np.split(keys[hits], start[1:]))
                     for item in index.candidates(seeds).tolist()]
            out = []
            for r, item in pairs:
                first, last = np.searchsorted(row, [r, r + 1])
                words = vocabulary.texts[item].tolist()
                own = np.where(np.isin(numbers[first:last], vocabulary.texts[item]), numbers[first:last], -1)
                tiled = sum(size for _, _, size in tiles(words, own.tolist()))
                if tiled >= MIN_COVERAGE * len(words):
                    out.append((r, names[item], tiled, tiled / len(words)))
            place, item, tiled, coverage = zip(*out) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [block.column("key").take(pa.array(place, pa.int64())), pa.array(item, items["item"].type),
                 pa.array(tiled, pa.int64()), pa.array(coverage, pa.float64())],
                ["key", "item", "tiled_words", "coverage"])

    return rows.mapInArrow(find, f"key {key_type}, item {item_type}, tiled_words long, coverage double")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that leak no item; rows with a null ID stay."""
    leaked = leaks(docs, items, key, text).select(F.col(key).alias("leaked")).distinct()
    return docs.join(leaked, docs[key] == leaked["leaked"], "left_anti")
