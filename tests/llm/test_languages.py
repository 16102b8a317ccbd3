import numpy as np

from careworks.llm.language_id import count_contexts, document_languages, frozen, identify
from tests.llm.rows import ODD, documents


def test_code_length_equals_a_walk_through_the_tree(spark):
    docs = documents(spark, ["abab abba", "aab"], lang="x").union(documents(spark, ["zz za"], lang="y"))
    model = frozen(count_contexts(docs).toArrow())
    training = [b"  " + text for text in (b"abab abba", b"aab")]

    def bits(context, byte):
        if len(context) == 0 and not any(byte in text[2:] for text in training):
            seen = [b for text in training for b in text[2:]]
            return -np.log2(len(set(seen)) / (len(seen) + len(set(seen)))) + 8
        seen = [text[i] for text in training for i in range(2, len(text)) if text[i - len(context):i] == context]
        if not seen:
            return bits(context[1:], byte)
        if byte in seen:
            return -np.log2(seen.count(byte) / (len(seen) + len(set(seen))))
        return -np.log2(len(set(seen)) / (len(seen) + len(set(seen)))) + bits(context[1:], byte)

    import pyarrow as pa
    text = b"  abz bq"
    want = sum(bits(text[i - 2:i], text[i]) for i in range(2, len(text)))
    assert np.isclose(model.costs(pa.array(["", "ABZ bq"]), model.index())[:, 0], [0, want], rtol=1e-5).all()


def test_texts_without_letters_are_undetermined(spark):
    model = frozen(count_contexts(documents(spark, ["some words", None])).toArrow())
    found = identify(documents(spark, [*ODD, "12 !?"]), model, ["doc_id"]).collect()
    assert [row.lang_pred for row in found] == ["und"] * 3 + ["xx"] * 7 + ["und"]
    nothing = frozen(count_contexts(documents(spark, []).limit(0)).toArrow())
    assert identify(documents(spark, ["text"]), nothing, ["doc_id"]).first().lang_pred == "und"


def test_held_out_languages(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(known, "doc_id").where("held_out").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.95
