import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from careworks.llm import repeated_passages
from careworks.llm.components import connected_components
from careworks.llm.near_duplicates import fingerprint_links, near_duplicates, one_per_group
from careworks.llm.repeated_passages import without_repeats
from tests.llm.rows import ODD, documents, sentence


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(links):
    """Smallest node reachable from each node of a list of links."""
    root = {node: node for link in links for node in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_links_join_what_is_three_bits_apart(spark):
    draw, values = random.Random(5), []
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(5):
            values.append(value)
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                value ^= 1 << bit
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    near = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert groups([tuple(row) for row in links.collect()]) == groups(near)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 200), (7, 3)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {node: root for node, root in groups(links).items() if node != root}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_and_odd_rows(spark):
    texts = [sentence(1, 400), sentence(1, 400).upper(), sentence(2, 400), sentence(1, 400) + " z"]
    odd = [text if isinstance(text, tuple) else (k + 10, text) for k, text in enumerate(ODD)]
    docs = documents(spark, [*texts, *odd])
    rows = near_duplicates(docs).collect()
    text = {row.doc_id: row.text for row in docs.collect()}
    assert len(rows) == docs.count()
    assert all(int(row.fingerprint, 16) == plain_fingerprint(text[row.doc_id]) for row in rows)
    component = {row.doc_id: row.component_id for row in rows}
    assert [component[k] for k in (0, 1, 2, 10, 11, 12)] == [0, 0, 2, 10, 10, 10]
    kept = [row.doc_id for row in one_per_group(docs).collect()]
    assert 0 in kept and 2 in kept and 10 in kept and not {1, 11, 12} & set(kept)
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed, common_rows", [(0, 1000), (1, 1000), (2, 1), (3, 4)])
def test_repeated_passages_equal_a_search_of_all_windows(spark, monkeypatch, seed, common_rows):
    monkeypatch.setattr(repeated_passages, "SAMPLED", 2)
    monkeypatch.setattr(repeated_passages, "COMMON_ROWS", common_rows)
    draw = random.Random(seed)
    passages = [sentence(k, n) for k, n in enumerate((12, 13, 14, 30, 80))]
    texts = [" ".join(draw.choice([*passages, sentence(draw.random(), 9)]) for _ in range(draw.randint(0, 6)))
             for _ in range(60)]
    kept = {row.doc_id: row.text for row in without_repeats(documents(spark, texts)).collect()}
    first, gone = {}, {}
    for key, text in enumerate(texts):
        words = text.split()
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), key)
    for key, text in enumerate(texts):
        words = text.split()
        out = {i + k for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < key for k in range(13)}
        left = " ".join(word for i, word in enumerate(words) if i not in out)
        assert (kept.get(key) or "") == left
        assert key in kept or len(out) == len(words)


def test_windows_are_compared_by_their_whole_hashes(monkeypatch):
    hashes = np.array([1, 1 + (1 << 40), 1 + (1 << 63), 1], np.uint64)
    monkeypatch.setattr(repeated_passages.Words, "windows", lambda self, *_: (hashes[self.only], np.zeros(1, np.int64)))
    monkeypatch.setattr(repeated_passages, "anchors", lambda hashes, starts: np.zeros(len(starts), np.uint64))
    sent = []
    for key in range(4):
        monkeypatch.setattr(repeated_passages.Words, "only", [key], raising=False)
        document = pa.RecordBatch.from_pydict({"key": [key], "text": [sentence(key, 13)]})
        sent += repeated_passages.send_windows(iter([document]), np.zeros(0, np.uint64))
    found = pa.Table.from_batches(repeated_passages.meet(iter(sent)))
    assert found["key"].to_pylist() == [3]


def test_odd_rows_keep_their_texts(spark):
    docs = documents(spark, ODD)
    digest = lambda df: sorted(sha256(repr(tuple(row)).encode()).hexdigest() for row in df.collect())
    assert digest(without_repeats(docs)) == digest(docs)
    assert without_repeats(docs.limit(0)).columns == docs.columns
    assert np.all([row.score == "mine" for row in without_repeats(docs).collect()])
