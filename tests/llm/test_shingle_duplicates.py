import random

import pytest

from careworks.llm import shingle_duplicates as operator
from tests.llm.rows import ODD, documents, sentence


def shingles(text):
    words = (text or "").encode().lower().split()
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def expected(rows):
    """(n_shingles, component_id, kept) of each (doc_id, text), every pair being compared."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) > 0:
                group = [group[j] if g == group[i] else g for g in group]
    out = []
    for (key, _), own, g in zip(rows, sets, group):
        least = min((k for (k, _), other in zip(rows, group) if other == g and k is not None), default=None)
        out.append((key, len(own), least, key == least))
    return sorted(out, key=repr)


def edited(text, share, draw):
    return " ".join("x" + str(draw.random()) if draw.random() < share else word for word in text.split())


@pytest.mark.parametrize("block_shingles", [operator.BLOCK_SHINGLES, 2_000])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block_shingles):
    """Copies with up to a fifth of their words changed, in one block or in several."""
    monkeypatch.setattr(operator, "BLOCK_SHINGLES", block_shingles)
    draw = random.Random(3)
    texts = [sentence(k, 200) for k in range(12)]
    texts += [edited(texts[draw.randrange(4)], draw.random() / 8, draw) for _ in range(70)]
    texts += [texts[0].upper(), texts[0], "two words", "Two  Words", "one", "one", "b a b a b a", "a b a b"]
    docs = documents(spark, texts)
    assert sorted(map(tuple, operator.shingle_duplicates(docs).collect()), key=repr) == expected(list(enumerate(texts)))


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    rows = [(row.doc_id, row.text) for row in docs.collect()]
    assert sorted(map(tuple, operator.shingle_duplicates(docs).collect()), key=repr) == expected(rows)
    assert operator.shingle_duplicates(docs.limit(0)).count() == 0
