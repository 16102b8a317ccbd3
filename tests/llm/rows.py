"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def sentence(seed, n_words):
    """Made-up words that different seeds hardly share."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n_words))


def documents(spark, texts, **columns):
    """Documents numbered from 0, or (doc_id, text) pairs, with an extra column that clashes with result names."""
    pairs = [text if isinstance(text, tuple) else (k, text) for k, text in enumerate(texts)]
    rows = [(key, text, columns.get("lang", "xx"), columns.get("source", "web"), "mine") for key, text in pairs]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "é" * 3, (None, "no id here"), (7, "same row"), (7, "same row"),
       (8, "long " * 60_000), (9, "\x00 control \x1f")]
