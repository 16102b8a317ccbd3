"""Quality rules: texts whose characters and common words are spread as in no known language go.

Two rules need only the text: it must have enough words and must not
mostly repeat itself. The third compares the text's shares of character
classes and of common words with those of each language over the whole
corpus, by Jensen-Shannon distance. A text is kept if it is near enough to
at least one language. Short texts have rough shares, so each comparison
applies only from a minimum length on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

from careworks.llm.surface import character_classes, counts
from careworks.llm.words import Words, blocks

#: Frequent words of the languages the corpus is collected in.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on are this at from or an which he not",
    "fr": "le la les de des et un une du en que qui dans est pour pas au sur par plus avec ou elle son ce",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er",
    "es": "de la que el en y a los se del las por un para con no una su al lo como más pero sus le",
}
VOCABULARY = sorted({word for line in COMMON_WORDS.values() for word in line.split()})
#: Punctuation that may stand before or after a word.
EDGES = ".,;:!?'\"()-"
#: Least words, and largest percentage of words in repeated windows.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
#: Largest distance to the nearest language, and the words from which on a text is compared.
MAX_CLASS_DISTANCE, MIN_WORDS_CLASSES = 0.3, 50
MAX_WORD_DISTANCE, MIN_WORDS_COMMON = 0.28, 200

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def histograms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its characters by class and its words by common word, the last column being all others."""
    classes = character_classes(words.distinct)
    by_class = np.stack([words.total(column) for column in classes.T], axis=1)
    plain = pc.utf8_trim(pc.utf8_lower(words.distinct), EDGES)
    common = pc.index_in(plain, pa.array(VOCABULARY, plain.type)).fill_null(len(VOCABULARY)).to_numpy(
        zero_copy_only=False)
    width = len(VOCABULARY) + 1
    cells = words.row() * width + (common[words.ids] if len(words.ids) else 0)
    return by_class, np.bincount(cells, minlength=len(words.counts) * width).reshape(-1, width)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Summed histograms of every language over all texts; texts without a language are left out.

    What reaches the driver is one short row of sums per language and bin.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            histogram = np.concatenate(histograms(Words(block.column("text"))), axis=1)
            coded = block.column("lang").dictionary_encode()
            ids = coded.indices.to_numpy(zero_copy_only=False)
            for k, name in enumerate(coded.dictionary.to_pylist()):
                total = histogram[ids == k].sum(axis=0)
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()),
                     pa.array(total[used], pa.int64())], ["lang", "bin", "n"])

    rows = (docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
            .mapInArrow(sums, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")))
    references: dict[str, np.ndarray] = {}
    for name, position, n in rows.collect():
        references.setdefault(name, np.zeros(histogram_width()))[position] = n
    return references


def histogram_width() -> int:
    return character_classes(pa.array([""])).shape[1] + len(VOCABULARY) + 1


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row's shares from the reference's."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / max(reference.sum(), 1), p.shape)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1) for x in (p, q)]
    return np.sqrt(np.clip((parts[0] + parts[1]) / 2, 0, 1))


def judge(docs: DataFrame, references: dict[str, np.ndarray], carry: list[str], text: str = "text") -> DataFrame:
    """The columns ``carry`` of each row with its counts, distances and verdict.

    Null and empty texts have no words and fail the base rules. Without any
    reference only the base rules apply. Repeated rows are judged alike.
    """
    split = histogram_width() - len(VOCABULARY) - 1

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "judged_text"):
            texts = block.column("judged_text")
            words = Words(texts)
            n = counts(texts, words)
            by_class, by_word = histograms(words)
            near = [np.min([distance(h, r[part]) for r in references.values()] or [np.zeros(len(texts))], axis=0)
                    for h, part in ((by_class, slice(split)), (by_word, slice(split, None)))]
            failed = (n["n_words"] < MIN_WORDS) | (100 * n["n_repeat_words"] > MAX_REPEAT_PERCENT * n["n_words"])
            strange = ((near[0] > MAX_CLASS_DISTANCE) & (n["n_words"] >= MIN_WORDS_CLASSES)
                       | (near[1] > MAX_WORD_DISTANCE) & (n["n_words"] >= MIN_WORDS_COMMON))
            yield pa.RecordBatch.from_arrays(
                [*block.columns[:-1], *(pa.array(x, pa.int64()) for x in n.values()), pa.array(failed),
                 pa.array(~failed & ~strange), pa.array(near[0]), pa.array(near[1])],
                [*carry, *n, "base_failed", "kept", "class_distance", "word_distance"])

    rows = docs.select(*carry, F.col(text).alias("judged_text"))
    schema = StructType(rows.schema.fields[:-1])
    for name in COUNTS:
        schema.add(name, LongType())
    schema.add("base_failed", BooleanType()).add("kept", BooleanType())
    return rows.mapInArrow(verdicts, schema.add("class_distance", DoubleType()).add("word_distance", DoubleType()))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the quality rules on every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge(docs, language_references(docs), ["doc_id"])


def passing(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that the quality rules keep."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return judge(rows, language_references(docs, text, lang), ["row"]).where("kept").select("row.*")
