"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn on one feature after another, then on the
pairs of features that explain most of what is left. Every tree adds to the
lookup table of its feature or pair, so a score is a sum of table entries:
no tree is walked when texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from careworks.llm.surface import CLASS_NAMES, counts
from careworks.llm.quality_rules import histograms
from careworks.llm.scratch import stored
from careworks.llm.words import Words, blocks

FEATURES = ["log_words", "word_length", "distinct_words", "common_words", "repeated_lines", "repeated_words",
            *CLASS_NAMES]
#: Labelled texts the model is fitted on at most, chosen by a hash of their ID.
MAX_TRAINING_ROWS = 100_000
#: Bins per feature, and along each side of a pair's table.
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIRS, RATE, LEAVES = 150, 6, 0.1, 3
#: Added to every sum of second derivatives, so that leaves of few rows stay near zero.
DAMPING = 5.0


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, in the order of ``FEATURES``; all zero without words."""
    words = Words(texts)
    n = counts(texts, words)
    by_class, by_word = histograms(words)
    of_words, of_chars = np.maximum(n["n_words"], 1), np.maximum(n["word_chars"], 1)
    row = words.row()
    size = max(1, len(words.distinct))
    different = np.bincount(np.unique(row * size + words.ids) // size, minlength=len(of_words))
    columns = [np.log1p(n["n_words"]), n["word_chars"] / of_words, different / np.sqrt(of_words),
               by_word[:, :-1].sum(axis=1) / of_words, n["n_dup_lines"], n["n_repeat_words"] / of_words,
               *(by_class / of_chars[:, None]).T]
    return np.stack(columns, axis=1).astype(np.float32)


def leaf_steps(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Step of each bin from a tree of at most ``leaves`` leaves grown on binned sums."""
    step, spans = np.zeros(len(gradient)), [(0, len(gradient))]
    value = lambda a, b: gradient[a:b].sum() ** 2 / (weight[a:b].sum() + DAMPING)
    while len(spans) < leaves:
        best = (1e-9, None, 0)
        for a, b in spans:
            g, h = np.cumsum(gradient[a:b])[:-1], np.cumsum(weight[a:b])[:-1]
            if len(g):
                gain = (g ** 2 / (h + DAMPING) + (gradient[a:b].sum() - g) ** 2 / (weight[a:b].sum() - h + DAMPING)
                        - value(a, b))
                best = max(best, (gain.max(), (a, b), a + 1 + int(gain.argmax())), key=lambda x: x[0])
        if best[1] is None:
            break
        spans.remove(best[1])
        spans += [(best[1][0], best[2]), (best[2], best[1][1])]
    for a, b in spans:
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + DAMPING)
    return step


def pair_steps(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Step of each cell of a pair's table from its best cut into four quarters, and the gain of that cut."""
    corner = lambda x: np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    g, h = corner(gradient), corner(weight)
    i, j = np.ix_(range(1, len(g) - 1), range(1, len(g) - 1))
    quarters = lambda x: np.stack([x[i, j], x[i, [[-1]]] - x[i, j], x[[[-1]], j] - x[i, j],
                                   x[-1, -1] - x[i, [[-1]]] - x[[[-1]], j] + x[i, j]])
    values, weights = quarters(g), quarters(h) + DAMPING
    gain = (values ** 2 / weights).sum(axis=0)
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    upper_left, upper_right, lower_left, lower_right = (values / weights)[:, a, b]
    step = np.empty(gradient.shape)
    step[:a + 1, :b + 1], step[:a + 1, b + 1:] = upper_left, upper_right
    step[a + 1:, :b + 1], step[a + 1:, b + 1:] = lower_left, lower_right
    return step, float(gain[a, b])


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per pair of features; an unfitted one scores 0.5."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    single: np.ndarray | None = None
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        if self.single is not None:
            bins = self.bins(rows)
            for table, b in zip(self.single, bins):
                total += table[b]
            for (i, j), table in self.pairs.items():
                total += table[coarse(bins[i]), coarse(bins[j])]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit on rows of features with labels 0 and 1; with one label only, score its smoothed rate."""
    rate = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(rate / (1 - rate))))
    if len(np.unique(labels)) < 2:
        return model
    model.edges = [np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1]) for column in rows.T]
    model.single = np.zeros((rows.shape[1], BINS))
    bins, total = model.bins(rows), np.full(len(rows), model.base)

    def derivatives() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for k, b in enumerate(bins):
            g, h = derivatives()
            step = RATE * leaf_steps(np.bincount(b, g, BINS), np.bincount(b, h, BINS), LEAVES)
            model.single[k] += step
            total += step[b]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        g, h = derivatives()
        cell = coarse(bins[i]) * PAIR_BINS + coarse(bins[j])
        return cell, [np.bincount(cell, x, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for x in (g, h)]

    gains = {pair: pair_steps(*grid(*pair)[1])[1] for pair in combinations(range(len(bins)), 2)}
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in sorted(gains, key=gains.get)[-PAIRS:]}
    for _ in range(ROUNDS // 3):
        for pair, table in model.pairs.items():
            cell, sums = grid(*pair)
            step = RATE * pair_steps(*sums)[0]
            table += step
            total += step.ravel()[cell]
    return model


def with_features(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """The columns ``carry`` of each row with its ``features``."""
    rows = docs.select(*carry, F.col(text).alias("scored_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "scored_text"):
            values = features(block.column("scored_text"))
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES),
                                             pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], lists], [*carry, "features"])

    return rows.mapInArrow(measure, f"{kept}, features array<float>")


def train(featured: DataFrame, labels: DataFrame, key: str, label: str) -> AdditiveModel:
    """Fit on the labelled rows among ``featured``; null labels and unlabelled rows are left out.

    Of more than ``MAX_TRAINING_ROWS``, those with the smallest hashes of their
    keys count. Larger hashes are dropped before the sort, so that the task
    that merges the sorted rows gets little more than it keeps.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("known_label"))
    share = 1.1 * MAX_TRAINING_ROWS / max(1, featured.select(key).join(known, key).count())
    rank = F.xxhash64(key)
    if share < 1:
        featured = featured.where(rank <= int(-2**63 + share * 2**64))
    sample = featured.join(known, key).orderBy(rank, key).limit(MAX_TRAINING_ROWS).select("features", "known_label").toArrow()
    rows = np.array(sample["features"].combine_chunks().flatten()).reshape(-1, len(FEATURES))
    return fit(rows, sample["known_label"].to_numpy())


def score(featured: DataFrame, model: AdditiveModel) -> DataFrame:
    """Replace ``features`` by ``score`` and ``predicted`` (1 from a score of 0.5 on)."""
    kept = [f for f in featured.schema.fields if f.name != "features"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("features").flatten()).reshape(-1, len(FEATURES))
            chance = model.score(rows)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                [*(f.name for f in kept), "score", "predicted"])

    return featured.mapInArrow(add, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
                               + ", score double, predicted int")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled two thirds that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3
    featured = stored(with_features(docs, ["doc_id"]).select("doc_id", (fold == 1).alias("held_out"), "features"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score(featured, train(featured.where("not held_out"), labels, "doc_id", "quality"))
