"""License scan: known notices found through winnowed fingerprints and checked by alignment.

The fingerprints of all notices form an inverted index. A text's own
fingerprints pick the notices it may hold and the diagonals on which they
would lie; an alignment within a band around the diagonal then counts the
notice's words that the text has in order, so missing, added and changed
words only lower the coverage. The words that name the licence must be there,
so that a notice of another licence or version is not taken for a known one.

Whole licence texts and file headers may be thousands of words long. Runs of
a few words show where one may lie; it is then aligned with all the text
around there, and the stretch where matched words outweigh others is its place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from careworks.llm.templates import MARKS, NOTICES, Text, license_texts
from careworks.llm.vocabulary import Vocabulary, plain_words, shingle_keys
from careworks.llm.words import Words, blocks

#: Words per shingle, and neighbouring shingles of which the smallest is a fingerprint.
SHINGLE, WINNOW = 2, 2
#: Words by which a match may drift from its diagonal, and the least share of a notice's words.
BAND, MIN_COVERAGE = 4, 0.8
#: Words of a run that shows where a longer text may lie. One with ``MIN_COVERAGE`` of its words has such a run.
SEED = 4


def winnowed(keys: np.ndarray) -> np.ndarray:
    """Places of the smallest key among every ``WINNOW`` neighbours; zero keys are never picked."""
    if len(keys) < WINNOW:
        return np.flatnonzero(keys)
    ranked = np.where(keys == 0, np.uint64(0xFFFFFFFFFFFFFFFF), keys)
    near = np.lib.stride_tricks.sliding_window_view(ranked, WINNOW)
    picked = np.unique(np.arange(len(near)) + near.argmin(axis=1))
    return picked[keys[picked] != 0]


def align(notice: list[int], text: list[int], start: int) -> tuple[int, int, int]:
    """Most words of ``notice`` found in order near ``start``: (matched, first place, last place) in ``text``.

    Row by row over the notice, only places within ``BAND`` words of the
    diagonal are filled. Of equally good alignments the shortest span wins.
    """
    nothing = (0, 0, -1)  # matched, minus the span's length so far, first place
    before = {}
    best = (0, 0, -1, -1)
    for i, word in enumerate(notice):
        row, left = {}, nothing
        for j in range(max(0, start + i - BAND), min(len(text), start + i + BAND + 1)):
            options = [left, before.get(j, nothing)]
            if text[j] == word:
                matched, _, first = before.get(j - 1, nothing)
                first = j if first < 0 else first
                options.append((matched + 1, first - j, first))
                best = max(best, (matched + 1, first - j, first, j))
            row[j] = left = max(options)
        before = row
    return best[0], best[2], best[3]


def common_words(notice: list[int], text: list[int]) -> np.ndarray:
    """Most words of ``notice`` found in order in each beginning of ``text``, the empty one first."""
    at = defaultdict(int)
    for i, word in enumerate(notice):
        at[word] |= 1 << i
    every = open_bits = (1 << len(notice)) - 1  # a bit goes out where the count rises along the notice
    counts = [0]
    for word in text:
        met = open_bits & at.get(word, 0)
        if met:
            open_bits = (open_bits + met | open_bits - met) & every
        counts.append(len(notice) - open_bits.bit_count() if met else counts[-1])
    return np.array(counts)


def best_stretch(notice: list[int], text: list[int]) -> tuple[int, int, int]:
    """Like ``align``, over all of ``text``: a matched word may cost at most one other word on the way."""
    counts = common_words(notice, text)
    end = int(np.argmax(2 * counts - np.arange(len(counts))))
    counts = common_words(notice[::-1], text[:end][::-1])
    length = int(np.argmax(2 * counts - np.arange(len(counts))))
    return int(counts[length]), end - length, end - 1


class TextIndex:
    """Every run of ``SEED`` words in the texts, to find where a document may hold one; shorter texts count whole."""

    def __init__(self, texts: Sequence[Text]):
        self.vocabulary = Vocabulary([plain_words(text.text) for text in texts])
        self.sizes = [np.bincount(words, minlength=len(self.vocabulary.words)) for words in self.vocabulary.texts]
        self.seeds = defaultdict(lambda: defaultdict(list))
        for k, words in enumerate(self.vocabulary.texts):
            length = min(SEED, len(words))
            for place, seed in enumerate(shingle_keys(words, length).tolist()):
                self.seeds[length][seed].append((k, place))
        self.seeds = {length: dict(seeds) for length, seeds in self.seeds.items()}
        self.known = {length: np.array(sorted(seeds), np.uint64) for length, seeds in self.seeds.items()}

    def rows(self, numbers: np.ndarray, row: np.ndarray) -> dict[int, dict[int, set[int]]]:
        """For each row the texts that it may hold, with the places where they would begin."""
        near = defaultdict(lambda: defaultdict(set))
        for length, seeds in self.seeds.items():
            keys = shingle_keys(numbers, length)
            hits = np.flatnonzero(keys)
            hits = hits[np.isin(keys[hits], self.known[length]) & (row[hits] == row[hits + length - 1])]
            first = np.searchsorted(row, row[hits])
            for r, place, seed in zip(row[hits].tolist(), (hits - first).tolist(), keys[hits].tolist()):
                for k, at in seeds[seed]:
                    near[r][k].add(place - at)
        return near

    def spans(self, numbers: np.ndarray, near: dict[int, set[int]]) -> Iterator[tuple[int, int, int, int]]:
        """(text, matched, first place, last place) of the texts that one document holds."""
        size = np.bincount(numbers[numbers >= 0], minlength=len(self.vocabulary.words))
        for k, starts in near.items():
            words = self.vocabulary.texts[k].tolist()
            if np.minimum(size, self.sizes[k]).sum() < MIN_COVERAGE * len(words):
                continue
            drift, done = BAND + len(words) // 5 if len(words) > SEED else 0, None
            for start in sorted(starts):
                if done is not None and start <= done:
                    continue
                done, begin = start + drift, max(0, start - drift)
                matched, first, last = best_stretch(words, numbers[begin:max(0, done + len(words) + drift)].tolist())
                if matched >= MIN_COVERAGE * len(words):
                    yield k, matched, begin + first, begin + last


def scan(docs: DataFrame, notices: dict[str, str], key: str = "doc_id", text: str = "text",
         texts: Sequence[Text] = ()) -> DataFrame:
    """Notices in documents: (key, license, coverage, first_word, last_word), places counted in words from 0.

    ``notices`` are single sentences, ``texts`` may have any length. One row
    per notice or text found; a notice with an entry in ``MARKS`` must show
    it. Where they overlap, the one with the most matched words stays. Null
    and empty documents hold none; repeated rows return once each.
    """
    names = [*notices, *(each.license for each in texts)]
    marks = [*map(MARKS.get, notices), *(each.mark for each in texts)]
    vocabulary, longer = Vocabulary([plain_words(notice) for notice in notices.values()]), TextIndex(texts)
    index = defaultdict(list)
    for k, words in enumerate(vocabulary.texts):
        keys = shingle_keys(words, SHINGLE)
        for place in winnowed(keys).tolist():
            index[int(keys[place])].append((k, place))
    known = np.array(sorted(index), np.uint64)

    def marked(k: int, notice: list[int], numbers: np.ndarray, first: int, last: int,
               wording: Callable[[int, int], str]) -> bool:
        """Whether the document names the licence where notice ``k`` was found, changed words at its ends included."""
        before, after = notice.index(numbers[first]), notice[::-1].index(numbers[last])
        return marks[k] is None or bool(
            marks[k].search(wording(max(0, first - before), min(len(numbers) - 1, last + after))))

    def notice_spans(numbers: np.ndarray, candidates: set[tuple[int, int]],
                     wording: Callable[[int, int], str]) -> Iterator[tuple[int, float, int, int, int]]:
        listed = numbers.tolist()
        for k, start in candidates:
            notice = vocabulary.texts[k].tolist()
            matched, first, last = align(notice, listed, start)
            if matched >= MIN_COVERAGE * len(notice) and marked(k, notice, numbers, first, last, wording):
                yield matched, matched / len(notice), -first, k, last

    def text_spans(numbers: np.ndarray, candidates: dict[int, set[int]],
                   wording: Callable[[int, int], str]) -> Iterator[tuple[int, float, int, int, int]]:
        for k, matched, first, last in longer.spans(numbers, candidates):
            words = longer.vocabulary.texts[k].tolist()
            if marked(len(notices) + k, words, numbers, first, last, wording):
                yield matched, matched / len(words), -first, len(notices) + k, last

    def apart(found: list[tuple[int, float, int, int, int]]) -> list[tuple[int, float, int, int]]:
        chosen = []
        for _, coverage, first, k, last in sorted(found, reverse=True):
            if all(last < a or -first > b for _, _, a, b in chosen):
                chosen.append((k, coverage, -first, last))
        return sorted(chosen, key=lambda span: span[2])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words(block.column("text"))
            numbers, row, place = vocabulary.read(words)
            keys = shingle_keys(numbers, SHINGLE)
            hits = winnowed(keys)
            hits = hits[np.isin(keys[hits], known) & (row[hits] == row[hits + SHINGLE - 1])]
            near = defaultdict(set)
            for hit in hits.tolist():
                first = np.searchsorted(row, row[hit])
                near[int(row[hit])].update((k, int(hit - first) - at) for k, at in index[int(keys[hit])])
            text_numbers = longer.vocabulary.read(words)[0]
            text_near = longer.rows(text_numbers, row)
            out = []
            for r in sorted({*near, *text_near}):
                first, last = np.searchsorted(row, [r, r + 1])

                def wording(a: int, b: int) -> str:
                    ids = words.ids[words.first[r] + place[first + a]:words.first[r] + place[first + b] + 1]
                    return " ".join(plain_words(" ".join(words.distinct.take(pa.array(ids)).to_pylist())))

                found = [*notice_spans(numbers[first:last], near.get(r, set()), wording),
                         *text_spans(text_numbers[first:last], text_near.get(r, {}), wording)]
                out += [(r, names[k], coverage, int(place[first + a]), int(place[first + b]))
                        for k, coverage, a, b in apart(found)]
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [block.column("key").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())],
                ["key", "license", "coverage", "first_word", "last_word"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(find, f"key {dict(rows.dtypes)['key']}, license string, coverage double, "
                                 "first_word long, last_word long").withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices, file headers and whole license texts in all documents."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet"), NOTICES, texts=license_texts())
