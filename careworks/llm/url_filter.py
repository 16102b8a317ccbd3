"""URL filter: allow and block entries for hosts and paths, the longest match deciding.

The entries form a trie over reversed host labels, and each host's entries
a trie over path segments. An entry covers its host, all subdomains of it,
and every path that begins with its own path. Among the entries that fit a
URL the one with the most host labels wins, then the one with the longest
path; block wins over allow for one and the same entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Most entries one broadcast trie may hold (about 100 bytes each).
MAX_ENTRIES = 2_000_000

CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


class Node(dict):
    """Children by host label or path segment; ``paths`` roots a host's paths and ``ends`` lists last segments."""

    __slots__ = ("paths", "ends")

    def child(self, part: str) -> Node:
        return self.setdefault(part, Node())


def build(rules: Iterable[tuple[str, str, str]]) -> Node:
    """A trie of (verdict, host, path) entries."""
    root = Node()
    for count, (verdict, host, path) in enumerate(sorted(rules, key=lambda rule: rule[0] == "block")):
        if count >= MAX_ENTRIES:
            raise ValueError(f"more than {MAX_ENTRIES} entries; split them and keep the longest match of the parts")
        node = root
        for label in reversed(host.split(".")):
            node = node.child(label)
        node.paths = node = getattr(node, "paths", None) or Node()
        *whole, last = path.split("/")
        for segment in whole:
            node = node.child(segment)
        node.ends = getattr(node, "ends", None) or {}
        node.ends[last] = (host + path, verdict)
    return root


def longest(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The entry that decides on a URL: its text and its verdict."""
    found, node, segments = None, root, path.split("/")
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        inner = getattr(node, "paths", None)
        on_host = None
        for segment in segments:
            if inner is None:
                break
            fits = [end for end in getattr(inner, "ends", None) or () if segment.startswith(end)]
            if fits:
                on_host = inner.ends[max(fits, key=len)]
            inner = inner.get(segment)
        found = on_host or found
    return found


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], carry: list[str], url: str = "url",
          default: str = "allow") -> DataFrame:
    """The columns ``carry`` of each row with host, path, deciding entry and verdict.

    The host is what follows the first ``://``, A-Z lower-cased. URLs without
    it, and null ones, have an empty host and path. Where no entry fits, the
    entry is null and the verdict is ``default``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build(rules))
    parts = r"://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = pages.select(
        *carry,
        F.coalesce(F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")).alias("path"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = trie.value
        for batch in batches:
            found = [longest(root, host, path) or (None, default)
                     for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([entry[k] for entry in found], pa.string()) for k in (0, 1))],
                [*batch.schema.names, "rule", "verdict"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(decide, f"{kept}, rule string, verdict string")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the crawl's URL rules on every page."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"), CRAWL_RULES, ["page_id"])
