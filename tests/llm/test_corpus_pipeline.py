"""The stages one after the other, on tables with odd rows and unusual column names."""

import random

import corpus_pipeline
from careworks.llm.near_duplicates import one_per_group
from tests.llm.rows import ODD, sentence

SCHEMA = "doc_id long, text string, lang string, source string, copies int, copy int, `page-url` string, `a.b` string"
ITEM = sentence("item", 40)


def folder_of(spark, folder, rows):
    spark.createDataFrame([(key, text, "xx", source, 1, 2, "url", "dot") for key, text, source in rows], SCHEMA) \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_acts(spark, tmp_path):
    passage = sentence("shared", 60)
    texts = {k: sentence(k, 300) for k in range(20)}
    texts |= {20: texts[0], 21: f"{sentence(21, 100)} {passage}", 22: f"{sentence(22, 100)} {passage}",
              23: f"{sentence(23, 60)} {ITEM}", 24: "too short"}
    rows = [(k, text, "ab"[k % 2]) for k, text in texts.items()]
    rows += [(None, texts[1], "a"), (None, sentence("unnamed", 200), "a"), (5, texts[5], "b")]
    rows += [(k + 100 if not isinstance(text, tuple) else text[0], text[1] if isinstance(text, tuple) else text, None)
             for k, text in enumerate(ODD)]
    random.Random(1).shuffle(rows)
    out = corpus_pipeline.run(spark, folder_of(spark, tmp_path, rows))
    assert out.columns == ["doc_id", "text", "lang", "source", "copies", "page-url", "a.b", "copy"]
    found = out.collect()
    assert len({(row.doc_id, row.text, row["copy"]) for row in found}) == len(found)
    kept = {row.doc_id: row.text for row in found}
    assert len(kept) > 10 and not {20, 23, 24} & set(kept)
    assert len({row.text for row in found}) == len({row.doc_id for row in found})
    assert all(passage not in text for key, text in kept.items() if key == 22)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder_of(spark, tmp_path, [])).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = sentence("same", 50)
    rows = [(1, text), (1, text), (None, text), (None, text), (2, text), (None, sentence("a", 50)), (None, sentence("a", 50))]
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id is None, row.text == text) for row in kept) == [(False, True), (True, False)]
    assert [row.doc_id for row in kept if row.doc_id is not None] == [1]
