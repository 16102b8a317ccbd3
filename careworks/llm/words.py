"""Whole-batch word arithmetic on Arrow text columns.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Texts are handled in blocks of a few
megabytes, whatever the size of the Arrow batch they came in, so a task's
memory follows the block size and the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: The characters that separate words, as a regular-expression class body.
SPACE = r"\x20\x09-\x0D"
#: Matches one word in Spark SQL.
WORD = rf"[^{SPACE}]+"
#: Bytes of text handled at once.
BLOCK_BYTES = 4 << 20
#: Odd multiplier of the rolling window hash.
STEP = np.uint64(0x9E3779B97F4A7C15)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose texts add up to about ``block_bytes``."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(size, dtype=np.int64) // block_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(size)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


class Words:
    """The words of a column of texts, in order.

    ``distinct`` holds each different word once and ``ids`` the position in
    it of every word; row ``r`` owns words ``first[r]`` to ``first[r + 1]``.
    """

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = parts.flatten().dictionary_encode()
        ids = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)
        self.distinct = coded.dictionary
        blank = pc.index(self.distinct, pa.scalar("", self.distinct.type)).as_py()
        if blank >= 0:  # what the split leaves before the first and after the last word
            real = ids != blank
            ends = np.concatenate([[0], np.cumsum(real)])[ends]
            ids = ids[real]
        self.ids = ids
        self.first = np.concatenate([[0], ends]).astype(np.int64)
        self.counts = np.diff(self.first)

    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        each = np.fromiter(map(xxhash.xxh64_intdigest, self.distinct.to_pylist()), np.uint64, len(self.distinct))
        return each[self.ids] if len(each) else np.zeros(0, np.uint64)

    def total(self, of_distinct: np.ndarray) -> np.ndarray:
        """Sum over each row's words of a number given for each distinct word."""
        if not len(self.ids):
            return np.zeros(len(self.counts), np.int64)
        return per_row(np.asarray(of_distinct)[self.ids], self.first)

    def windows(self, length: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each window of ``length`` words within a row, and its first word's position."""
        hashes = self.hashes() if hashes is None else hashes
        if len(hashes) < length:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        rolled = rolling(hashes, length)
        last = np.repeat(self.first[1:] - length, self.counts)[: len(rolled)]
        starts = np.flatnonzero(np.arange(len(rolled)) <= last)
        return rolled[starts], starts


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values."""
    n = len(hashes) - length + 1
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= STEP
        out += hashes[k:k + n]
    return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the difference of any bit over all bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, which owns ``first[r]`` to ``first[r + 1]``."""
    running = np.concatenate([[0], np.cumsum(values)])
    return running[first[1:]] - running[first[:-1]]


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``length`` words that begins at one of ``starts``
    (each given once)."""
    edge = np.zeros(total + 1, np.int32)
    edge[starts] += 1
    edge[starts + length] -= 1
    return np.cumsum(edge[:-1]) > 0
