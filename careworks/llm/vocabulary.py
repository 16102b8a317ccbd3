"""Finding short known texts inside long ones by numbering the words that they share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careworks.llm.words import Words

#: Punctuation that is dropped before and after a word.
EDGES = ".,;:!?'\"()[]{}<>*#|"


def plain(words: pa.Array) -> pa.Array:
    """Lower-cased words without punctuation around them."""
    return pc.utf8_trim(pc.utf8_lower(words.cast(pa.large_string())), EDGES)


def plain_words(text: str | None) -> list[str]:
    """The plain words of one text, those of punctuation alone left out."""
    return [word for word in plain(pa.array((text or "").split())).to_pylist() if word] if text else []


class Vocabulary:
    """Numbers for the words of a set of short texts."""

    def __init__(self, texts: list[list[str]]):
        self.words = sorted({word for text in texts for word in text})
        place = {word: k for k, word in enumerate(self.words)}
        self.texts = [np.array([place[word] for word in text], np.int32) for text in texts]

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number (-1: unknown), row and place in its row of every word that is not punctuation alone."""
        each = plain(words.distinct)
        number = pc.index_in(each, pa.array(self.words, pa.large_string())).fill_null(-1).to_numpy(zero_copy_only=False)
        blank = pc.equal(each, "").to_numpy(zero_copy_only=False)
        if not len(words.ids):
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        row, place = words.row(), np.arange(len(words.ids)) - np.repeat(words.first[:-1], words.counts)
        real = ~blank[words.ids]
        return number[words.ids][real], row[real], place[real]


def shingle_keys(numbers: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive numbers, zero where one of them is unknown."""
    n = len(numbers) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    keys, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(length):
        part = numbers[k:k + n]
        known &= part >= 0
        keys = (keys + part.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return np.where(known, keys | np.uint64(1), 0)
