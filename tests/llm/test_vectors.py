import math
import random
from collections import defaultdict

import numpy as np
import pytest

from careworks.llm import vector_codes as codes
from careworks.llm.vectors import FURTHEST, SCALE
from careworks.llm.whitening import OFFSET, eigenvectors, whitened

SCHEMA = "vec_id long, embedding array<float>, label string, key string"
BROKEN = [None, [1.0, None, 2.0], [math.nan] * 8, [math.inf] + [0.0] * 7]


def table(spark, vectors):
    """Vectors numbered from 0, with repeated labels and a column that clashes with the operators' own."""
    return spark.createDataFrame([(k, v, [None, "a", "b"][k % 3], "mine") for k, v in enumerate(vectors)], SCHEMA)


def draw_vectors(n, width, seed=0):
    draw = np.random.default_rng(seed)
    return (draw.standard_normal((n, width)) * np.linspace(2, 0.5, width)).astype(np.float32).tolist()


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3], [2, 2, -1, -1, 0, 0], [1, 1 + 1e-9, 7], [0, 0], [4], [1e-8, 1e8, 3]])
def test_components_of_known_matrices(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = turn * np.array(values, float) @ turn.T
    found, vectors = eigenvectors(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * max(map(abs, values), default=1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(map(abs, values)))


def test_whitened_vectors_equal_a_plain_computation(spark):
    vectors = draw_vectors(300, 12) + BROKEN + [[0.5, 0.25]]
    rows = whitened(table(spark, vectors)).collect()
    kept = {k: v + [0.0] * (12 - len(v)) for k, v in enumerate(vectors) if v not in BROKEN}
    x = np.floor(SCALE * np.array(list(kept.values()))).astype(int) + OFFSET
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(rows) == 8 * n and {row.vec_id for row in rows} == set(kept)
    found = {(row.vec_id, row.component): row for row in rows}
    for component in range(1, 9):
        value, axis = values[-component], axes[:, -component]
        expected = (x - total / n) @ axis / np.sqrt(value)
        own = np.array([found[k, component].whitened for k in kept])
        assert min(abs(own - expected).max(), abs(own + expected).max()) < 1e-9
        assert abs(found[0, component].explained - value / values.sum()) < 1e-12
    assert all(row.n == n and row.identity_error < 1e-10 for row in rows)
    for place, k in enumerate(kept):
        assert found[k, 1].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[place], total))


def test_whitening_without_variance(spark):
    rows = whitened(table(spark, [[1.0, 2.0, 3.0]] * 3)).collect()
    assert [(row.whitened, row.explained, row.deviation) for row in rows] == [(None, 0, 0)] * 9
    line = whitened(table(spark, [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]])).collect()
    assert all((row.whitened is None) == (row.component == 2) and row.identity_error < 1e-12 for row in line)
    for vectors in ([], BROKEN, [[], []]):
        assert whitened(table(spark, vectors)).collect() == []


def test_products_are_exact_at_any_size():
    draw = random.Random(2)
    a, b = ([[draw.randint(-FURTHEST, FURTHEST) >> draw.choice([0, 20]) for _ in range(9)] for _ in range(n)] for n in (20, 7))
    expected = [[sum(x * y for x, y in zip(one, other)) for other in b] for one in a]
    assert codes.exact_products(np.array(a), np.array(b)).tolist() == expected


def plain_codes(vectors, entries):
    """Codes, errors and codebooks in plain Python; ``vectors`` are whole numbers by key."""
    width = len(next(iter(vectors.values()))) // 4
    parts = {k: [tuple(v[p * width:(p + 1) * width]) for p in range(4)] for k, v in vectors.items()}
    books = [[parts[k][p] for k in sorted(parts)[:entries]] for p in range(4)]
    for turn in range(5):
        best = {k: [min((sum((a - b) ** 2 for a, b in zip(own[p], entry)), i) for i, entry in enumerate(books[p]))
                    for p in range(4)] for k, own in parts.items()}
        if turn == 4:
            return {k: ("".join(f"{i:02x}" for _, i in b), sum(e for e, _ in b)) for k, b in best.items()}, books
        for p in range(4):
            held = defaultdict(list)
            for k, b in best.items():
                held[b[p][1]].append(parts[k][p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*held[i])) if i in held else entry
                        for i, entry in enumerate(books[p])]


@pytest.mark.parametrize("n", [5, 150])
def test_codes_equal_a_plain_computation(spark, monkeypatch, n):
    monkeypatch.setattr(codes, "ENTRIES", 16)
    vectors = draw_vectors(n, 8, seed=n) + BROKEN + [[0.0] * 8, [0.5] * 6, [1e30] * 8]
    vectors += vectors[:3]
    whole = {k: [max(-FURTHEST, min(FURTHEST, math.floor(SCALE * x))) for x in v + [0.0] * (8 - len(v))]
             for k, v in enumerate(vectors) if v not in BROKEN}
    found, books = codes.vector_codes(table(spark, vectors))
    expected, plain_books = plain_codes(whole, 16)
    assert {row.key: (row.code, row.error) for row in found.collect()} == expected
    assert books.tolist() == [[list(entry) for entry in book] for book in plain_books]


def test_labels_add_up(spark, tmp_path):
    table(spark, [*draw_vectors(40, 8), *BROKEN]).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows, total = codes.embedding_codes(spark, str(tmp_path)).collect(), defaultdict(int)
    for row in rows:
        total[row.vec_id % 3] += row.error
    assert len(rows) == 40 and all(row.label_error == total[row.vec_id % 3] for row in rows)
    assert codes.vector_codes(table(spark, []))[0].collect() == []
