import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from careworks.llm import quality_model, quality_rules
from careworks.llm.surface import counts
from careworks.llm.words import Words
from tests.llm.rows import ODD, documents, sentence

TEXTS = ["a b c d e f g h " * 3, "x\nx\n\nx y\n x\nx", "# $5 | 7 <b>", sentence(1, 30) + "\n" + sentence(1, 30),
         "é ü\u00a0z \x0b tail ", "", "to " * 40]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_equal_plain_ones():
    texts = pa.array(TEXTS)
    found = np.stack(list(counts(texts, Words(texts)).values()), axis=1)
    assert [tuple(row) for row in found.tolist()] == [plain_counts(text) for text in TEXTS]


def test_distance_is_zero_for_equal_and_one_for_disjoint_shares():
    assert quality_rules.distance(np.array([[2, 2, 0], [0, 0, 5]]), np.array([1, 1, 0])).tolist() == [0, 1]


def test_rules_keep_usual_texts_and_drop_strange_ones(spark):
    usual = ["The cat and the dog sat by the door of the old house, " + sentence(k, 60) + "." for k in range(40)]
    strange = "$$$ ### %%% &&& " * 20 + " ".join(f"<{k}>" for k in range(400))
    docs = documents(spark, [*usual, strange, "too short", *ODD[:3]])
    assert sorted(row.doc_id for row in quality_rules.passing(docs).collect()) == list(range(40))
    assert quality_rules.passing(docs).columns == docs.columns


def test_odd_rows_are_judged(spark):
    docs = documents(spark, ODD)
    found = quality_rules.judge(docs, quality_rules.language_references(docs), ["doc_id"]).collect()
    assert len(found) == len(ODD) and not any(row.kept for row in found)
    assert quality_rules.passing(docs.limit(0)).count() == 0


def test_model_learns_an_interaction():
    draw = np.random.default_rng(3)
    rows = draw.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(int)
    model = quality_model.fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) >= 0.5) == labels[3000:]).mean() > 0.95


def test_held_out_quality(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_model.document_quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in rows)
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95


@pytest.mark.parametrize("labels", [[], [(3, 1)], [(3, None)]])
def test_few_labels_still_score_all_rows(spark, labels):
    featured = quality_model.with_features(documents(spark, ODD), ["doc_id"])
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    rows = quality_model.score(featured, quality_model.train(featured, known, "doc_id", "quality")).collect()
    assert len(rows) == len(ODD) and all(0 <= row.score <= 1 for row in rows)


def test_training_rows_are_those_with_the_smallest_hashes(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality_model, "MAX_TRAINING_ROWS", 2000)
    monkeypatch.setattr(quality_model, "fit", lambda rows, labels: seen.append((rows[:, 0], labels)))
    width = len(quality_model.FEATURES)
    featured = spark.range(6000).selectExpr("id AS doc_id", f"array_repeat(CAST(id AS float), {width}) AS features",
                                            "xxhash64(id) AS hash")
    labels = spark.range(1, 9000).selectExpr("id AS doc_id", "IF(id % 50 = 0, NULL, CAST(id % 2 AS int)) AS quality")
    quality_model.train(featured, labels, "doc_id", "quality")
    hashes = sorted((r.hash, r.doc_id) for r in featured.collect() if r.doc_id % 50)
    assert seen[0][0].tolist() == [key for _, key in hashes[:2000]]
    assert seen[0][1].tolist() == [key % 2 for _, key in hashes[:2000]]
