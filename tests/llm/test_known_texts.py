import random

import numpy as np

from careworks.llm.decontaminate import MIN_COVERAGE, MIN_TILE, SeedIndex, leaks, tiles, without_leaks
from careworks.llm.license_scan import scan
from careworks.llm.templates import GNU_HEADER, NOTICES, license_texts
from careworks.llm.vocabulary import shingle_keys
from tests.llm.rows import ODD, documents, sentence


def test_tiles_cover_a_reordered_passage():
    item = list(range(20))
    text = [-1, *item[12:], 5, -1, *item[:12], 3]
    assert sorted(tiles(item, text)) == [(0, 11, 12), (12, 1, 8)]
    assert tiles(item, item[:4]) == []


def test_a_run_that_a_longer_tile_cuts_short_keeps_its_free_words():
    the, a, b, c = [0], list(range(1, 7)), list(range(10, 15)), list(range(20, 23))
    item, text = [*the, *a, *b, *the, *c], [*b, *the, *a, *the, *c]
    assert tiles(item, text) == [(0, 5, 7), (7, 0, 5)]


def plain_tiles(item, text, least):
    """The longest common run of free words is taken again and again, every pair of starts being tried."""
    free_item, free_text, found = [True] * len(item), [True] * len(text), []

    def run(i, j):
        size = 0
        while (i + size < len(item) and j + size < len(text) and free_item[i + size] and free_text[j + size]
               and item[i + size] == text[j + size]):
            size += 1
        return size

    while True:
        size, i, j = min((-run(i, j), i, j) for i in range(len(item)) for j in range(len(text)))
        if -size < least:
            return found
        free_item[i:i - size] = free_text[j:j - size] = [False] * -size
        found.append((i, j, -size))


def test_tiles_equal_a_search_of_all_runs():
    draw = random.Random(4)
    for _ in range(60):
        item, text = (draw.choices(range(draw.choice([1, 2, 6])), k=draw.randint(1, 40)) for _ in range(2))
        assert tiles(item, text, 2) == plain_tiles(item, text, 2)


def test_very_long_repetitive_texts_are_tiled():
    item = [1] * 450 + [2, 3]
    assert tiles(item, [1] * 60_000) == [(0, 0, 450)]


def test_no_item_that_tiles_cover_is_left_out():
    draw = random.Random(4)
    for _ in range(60):
        items = [np.array([draw.randrange(4) for _ in range(draw.randint(0, 25))], np.int32) for _ in range(6)]
        text = np.array([draw.randrange(-1, 4) for _ in range(60)], np.int32)
        leaked = {k for k, item in enumerate(items) if len(item) >= MIN_TILE and
                  sum(size for _, _, size in tiles(item.tolist(), text.tolist())) >= MIN_COVERAGE * len(item)}
        index, keys = SeedIndex(items), shingle_keys(text, MIN_TILE)
        shared = keys[np.isin(keys, index.seeds)]
        assert leaked <= set(index.candidates(shared).tolist() if len(shared) else [])
    phrase = SeedIndex([np.arange(k, k + 12, dtype=np.int32) for k in range(3)])
    assert phrase.candidates(shingle_keys(np.arange(5, dtype=np.int32), MIN_TILE)).tolist() == []


def test_leaks_are_found_whole_reordered_and_changed(spark):
    item, other = sentence("item", 30), sentence("other", 40)
    words = item.split()
    reordered = " ".join(words[15:] + ["and"] + words[:15])
    texts = [sentence(1, 50) + " " + item.upper() + "! " + sentence(2, 50), reordered, " ".join(words[:14]),
             " ".join(words[:16]), sentence(3, 200), *ODD]
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (1, item), (5, "two words")],
                                  "item_id long, text string")
    docs = documents(spark, texts)
    found = {(row.doc_id, row.item_id): row.tiled_words for row in leaks(docs, items).collect()}
    assert found == {(0, 1): 30, (1, 1): 30, (3, 1): 16}
    assert without_leaks(docs, items).count() == docs.count() - 3
    assert leaks(docs, items.limit(0)).count() == 0


def test_notices_are_found_with_their_places(spark):
    texts = [f"{sentence(1, 10)}\n{notice}\n{sentence(2, 10)}" for notice in NOTICES.values()]
    found = scan(documents(spark, [*texts, "the license of the work"]), NOTICES).orderBy("doc_id").collect()
    assert [(row.doc_id, row.license, row.coverage, row.first_word, row.last_word) for row in found] == [
        (k, name, 1.0, 10, 9 + len(notice.split())) for k, (name, notice) in enumerate(NOTICES.items())]


def test_a_changed_notice_has_less_coverage(spark):
    text = "This work is now licensed under GNU General Public License, version 3."
    (row,) = scan(documents(spark, [text, *ODD]), NOTICES).collect()
    assert row.license == "GPL-3.0" and 0.8 <= row.coverage < 1


def test_a_notice_of_another_licence_or_version_is_not_taken_for_a_known_one(spark):
    others = ["This work is licensed under the GNU General Public License, version 2.", "Released under the Apache License.",
              "Licensed under CC BY 3.0.", "Licensed under CC BY NC ND 4.0.", "Licensed under the Apache License, Version 1.1."]
    same = {"This work is licensed under the GNU General Public License, version 3.0.": "GPL-3.0",
            "This work is licensed under version 3 of the GNU General Public License.": "GPL-3.0",
            "Licensed under the Apache License 2.0.": "Apache-2.0", "Released under the MIT Licence.": "MIT"}
    found = scan(documents(spark, [*others, *same]), NOTICES).orderBy("doc_id").collect()
    assert [(row.doc_id, row.license) for row in found] == list(enumerate(same.values(), len(others)))


def test_headers_and_whole_texts_are_found(spark):
    known = license_texts()
    own = [text for text in known if not (text.license == "AGPL-3.0" and len(text.text) > 10_000)]
    texts = [f"{sentence(1, 300)}\nCopyright (c) 2020 Some One\n{text.text}\n{sentence(2, 300)}" for text in own]
    found = scan(documents(spark, [*texts, *ODD]), NOTICES, texts=known).orderBy("doc_id").collect()
    assert [(row.license, row.coverage, row.first_word, row.last_word) for row in found] == [
        (text.license, 1.0, 305, 304 + len(text.text.split())) for text in own]


def test_changed_texts_are_found_and_those_of_other_licences_are_not(spark):
    known = license_texts()
    mit, gpl = (next(text.text for text in known if text.license == name) for name in ("MIT", "GPL-3.0"))
    commented = "\n".join(f"// {line}" for line in mit.replace("AUTHORS OR COPYRIGHT HOLDERS", "X Y Z COMPANY").splitlines())
    affero = gpl.replace("GENERAL PUBLIC LICENSE", "AFFERO GENERAL PUBLIC LICENSE").replace("29 June", "19 November")
    older = GNU_HEADER.format(*["General Public License"] * 3).replace("version 3", "version 2")
    found = scan(documents(spark, [commented, affero, older, f"{mit}\n\n{mit}"]), NOTICES, texts=known)
    assert [(row.doc_id, row.license) for row in found.orderBy("doc_id").collect()] == [
        (0, "MIT"), (1, "AGPL-3.0"), (3, "MIT"), (3, "MIT")]
