"""Surface counts of texts: what quality rules and quality scores look at."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careworks.llm.words import Words, covered, per_row

#: Characters that count as symbols.
SYMBOLS = "[#*$%&|<>]"
#: Length in words of the windows that repetition is measured on.
REPEAT_WINDOW = 8
#: Character classes, in the order ``character_classes`` counts them; any other character is a letter beyond ASCII.
CLASSES = {
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "stop": ".,;:'\"()-",
    "loud": "!?",
    "symbol": "#*$%&|<>@/\\_=+~^`[]{}",
}
CLASS_NAMES = [*CLASSES, "beyond_ascii"]


def character_classes(words: pa.Array) -> np.ndarray:
    """Characters of each class in each word: one row per word, one column per name in ``CLASS_NAMES``."""
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    kind = np.full(256, 255, np.uint8)
    kind[0xC0:] = len(CLASSES)  # the first byte of a character beyond ASCII
    for k, characters in enumerate(CLASSES.values()):
        kind[list(characters.encode())] = k
    found = kind[data]
    return np.stack([per_row(found == k, offsets - offsets[0]) for k in range(len(CLASS_NAMES))], axis=1)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    lines = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
    coded = lines.flatten().dictionary_encode()
    has_word = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    real = has_word[ids] if len(ids) else np.zeros(0, bool)
    kept = np.unique(row[real] * max(1, len(has_word)) + ids[real]) // max(1, len(has_word))
    return np.bincount(row[real], minlength=len(texts)) - np.bincount(kept, minlength=len(texts))


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words in windows whose word sequence the same text holds twice or more."""
    keys, starts = words.windows(REPEAT_WINDOW)
    keys = keys + words.row()[starts].astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return per_row(covered(starts[again], REPEAT_WINDOW, len(words.ids)), words.first)


def counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Counts per text; a null text counts as an empty one."""
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(pc.count_substring_regex(words.distinct, SYMBOLS)),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(words),
    }
