"""Chat formatting: reply trees become training conversations.

Messages point to the message that they answer. Self-joins, each reaching
twice as far as the one before, list the messages on every way from a leaf
to its root. The best-scored branches of each tree are kept, and each is
written as one text whose markers cannot be forged from inside a message:
backslashes and angle brackets in messages are escaped. Beside the text
stand the character spans that training computes its loss on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from careworks.llm.scratch import stored

OPEN, CLOSE = "<turn {}>", "</turn>\n"
TURN = re.compile(r"<turn ((?:[^\\<>]++|\\.)*+)>((?:[^\\<>]++|\\.)*+)</turn>\n", re.DOTALL)
#: Role whose messages the model learns to write.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One text of all (role, text) turns, and the spans of the learned role's texts in it."""
    pieces, spans, length = [], [], 0
    for role, text in turns:
        head, body = OPEN.format(escape(role)), escape(text)
        if role == LEARNED_ROLE:
            spans.append((length + len(head), length + len(head) + len(body)))
        pieces += [head, body, CLOSE]
        length += len(head) + len(body) + len(CLOSE)
    return "".join(pieces), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def root_paths(messages: DataFrame) -> DataFrame:
    """Every leaf of (tree, message, parent) rows with each message above it and its distance.

    A null parent, or one that its tree lacks, makes a root. Messages whose
    parents form a circle have no root and raise an error.
    """
    known = messages.select("tree", F.col("message").alias("parent"))
    up = stored(messages.select("tree", "message", "parent").join(known, ["tree", "parent"], "left_semi")
                .select("tree", "message", F.col("parent").alias("above")))
    leaves = messages.select("tree", "message").join(
        up.select("tree", F.col("above").alias("message")), ["tree", "message"], "left_anti")
    paths = stored(leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("distance")))
    reach, most = 1, messages.count()
    while not up.isEmpty():
        if reach > most:
            raise ValueError("reply links form a circle")
        higher = paths.join(up, ["tree", "message"]).select(
            "tree", "leaf", F.col("above").alias("message"), (F.col("distance") + reach).alias("distance"))
        paths = stored(paths.unionByName(higher))
        further = up.select("tree", F.col("message").alias("above"), F.col("above").alias("next"))
        up = stored(up.join(further, ["tree", "above"]).select("tree", "message", F.col("next").alias("above")))
        reach *= 2
    return paths


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best branches of each tree as (tree, leaf, formatted, loss_spans).

    ``messages`` has tree, message (unique in its tree), parent, role, text
    and score. A branch scores the sum of its messages' scores; ties go to the
    longer branch, then to the smaller leaf. Null roles and texts count as
    empty, null scores as 0. Messages with a null tree form one tree.
    """
    messages = messages.withColumn("tree", F.struct("tree"))  # a struct around null equals itself in joins
    on_path = root_paths(messages).join(messages.select("tree", "message", "role", "text", "score"),
                                        ["tree", "message"])
    whole = on_path.groupBy("tree", "leaf").agg(
        F.sum(F.coalesce("score", F.lit(0.0))).alias("score"), F.count("*").alias("length"),
        F.sort_array(F.collect_list(F.struct("distance", F.coalesce("role", F.lit("")).alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text"))), asc=False).alias("turns"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("length"), "leaf")
    chosen = whole.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column("turns")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("leaf"), pa.array([text for text, _ in done], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in done],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["tree", "leaf", "formatted", "loss_spans"])

    chosen = chosen.select("tree.tree", "leaf", "turns")
    kinds = dict(chosen.dtypes)
    return chosen.mapInArrow(
        write, f"tree {kinds['tree']}, leaf {kinds['leaf']}, formatted string, "
               "loss_spans array<struct<start: long, end: long>>")


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations with numbered turns as reply trees in which each row answers the one before it.

    Rows of one turn follow each other by role and text, repeated rows included.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select(F.col("conv_id").alias("tree"), "role", "text",
                                F.row_number().over(order).alias("message"))
    return rows.withColumns({"parent": F.col("message") - 1, "score": F.lit(0.0)})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read the output back and return digests of what it holds."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, text, spans in zip(*(batch.column(c).to_pylist() for c in ("tree", "formatted", "loss_spans"))):
                turns = read_turns(text)
                learned = "".join(unescape(text[span["start"]:span["end"]]) for span in spans)
                rows.append((tree, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(learned), sha256(learned.encode()).hexdigest(), len(text)))
            kinds = [batch.schema.field("tree").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [[]] * 6, kinds)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = format_trees(stored(threads(conversations)))
    return formatted.mapInArrow(
        digest, f"conv_id {dict(formatted.dtypes)['tree']}, n_turns long, turns_sha256 string, loss_chars long, "
                "loss_sha256 string, formatted_chars long")
