"""Records of one person under several IDs, found by date of birth and a similar name.

Two names at most two edits apart have at least one third in common: cut
one into three pieces, and an edit can spoil only one piece, so a piece is left
that stands in the other name, moved by two places at most. Names meet by date
of birth and such a piece, never all with all. Records with exactly the same
date and name are one from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careworks.session import work_dir

MAX_EDITS = 2


def _stored(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "matching") + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _piece(name: Column, length: Column, k: Column, shift: Column) -> Column:
    """The ``k``-th piece of a name of ``length`` characters: a hash of that length, ``k`` and the text."""
    n = MAX_EDITS + 1
    start, end = F.floor(k * length / n), F.floor((k + 1) * length / n)
    at = (start + shift + 1).cast("int")
    size = (end - start).cast("int")
    inside = (at >= 1) & (at + size - 1 <= F.length(name))
    return F.when(inside, F.xxhash64(length.cast("int"), k, F.substring(name, at, size)))


def similar_names(people: DataFrame) -> DataFrame:
    """(a, b): IDs of people born on the same date whose names are at most ``MAX_EDITS`` edits apart.

    ``people`` has one row per ``id``, ``born`` and ``name``. Each pair is
    listed once. The shorter name is cut and its pieces are looked for in the
    longer one. A piece moved by ``shift`` places costs as many edits before
    it, and what remains of the difference in length as many behind it, so only
    few places are possible.

    Every name becomes dozens of rows, which Spark's size estimate does not
    foresee. The hint keeps it from collecting them for a broadcast.
    """
    pieces = F.sequence(F.lit(0), F.lit(MAX_EDITS))
    name, length = F.col("name"), F.length("name")
    own = F.transform(pieces, lambda k: _piece(name, length, k, F.lit(0)))
    places = [(longer, shift) for longer in range(MAX_EDITS + 1) for shift in range(-MAX_EDITS, MAX_EDITS + 1)
              if abs(shift) + abs(longer - shift) <= MAX_EDITS]
    others = F.flatten(F.transform(
        F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(shift).alias("shift")) for longer, shift in places]),
        lambda p: F.transform(pieces, lambda k: _piece(name, length - p["longer"], k, p["shift"]))))
    cut = people.select(F.col("id").alias("a"), "born", F.col("name").alias("name_a"), F.explode(own).alias("piece"))
    held = people.select(F.col("id").alias("b"), "born", F.col("name").alias("name_b"),
                         F.explode(F.array_distinct(F.array_compact(others))).alias("piece"))
    once = (F.length("name_a") < F.length("name_b")) | (F.col("a") < F.col("b"))
    return (cut.join(held.hint("merge"), ["born", "piece"]).where(once)
            .where(F.levenshtein("name_a", "name_b", MAX_EDITS) >= 0).select("a", "b").distinct())


def smallest_linked(links: DataFrame) -> DataFrame:
    """(id, person): the smallest ID that any chain of links leads to, for every linked ID.

    Each round takes the smallest person among an ID's neighbours, then that
    person's own, so the way covered doubles; what a round has found is written.
    """
    both = _stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    known = _stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                    .select("id", F.least("id", "near").alias("person")))
    while True:
        neighbours = both.join(known, both["b"] == known["id"]).groupBy("a").agg(F.min("person").alias("found"))
        nearer = known.join(neighbours, known["id"] == neighbours["a"]).select("id", "person", F.least("person", "found").alias("found"))
        onward = known.select(F.col("id").alias("found"), F.col("person").alias("further"))
        moved = _stored(nearer.join(onward, "found").select("id", F.col("person").alias("before"),
                                                            F.least("found", "further").alias("person")))
        known = moved.select("id", "person")
        if moved.where("person != before").isEmpty():
            return known


def match_people(records: DataFrame, key: str, born: str, first_name: str, last_name: str) -> DataFrame:
    """Add ``person_id``, the smallest ``key`` of all records of the same person, and ``registrations``, their number.

    Records match if their dates of birth are equal and their full names are
    at most ``MAX_EDITS`` edits apart; chains of matches are one person. A
    record without date, first or last name is a person of its own. So is one
    without a match. Keys may repeat; each row counts.
    """
    named = (F.col(born).isNotNull() & (F.col(first_name) != "") & (F.col(last_name) != ""))
    name = F.when(F.coalesce(named, F.lit(False)), F.concat_ws(" ", first_name, last_name))
    rows = _stored(records.withColumns({"_born": F.col(born), "_name": name}))
    people = _stored(rows.where("_name IS NOT NULL").groupBy("_born", "_name").agg(
        F.min(key).alias("least"), F.count("*").alias("n")).select(
        F.sha2(F.concat_ws("|", "_born", "_name"), 256).alias("id"), F.col("_born").alias("born"),
        F.col("_name").alias("name"), "least", "n"))
    linked = smallest_linked(similar_names(people))
    grouped = people.join(linked, "id", "left").withColumn("person", F.coalesce("person", "id"))
    persons = grouped.groupBy("person").agg(F.min("least").alias("person_id"), F.sum("n").alias("registrations"))
    found = grouped.join(persons, "person").select(F.col("born").alias("_born"), F.col("name").alias("_name"), "person_id",
                                                   "registrations")
    return rows.join(found, ["_born", "_name"], "left").withColumns({
        "person_id": F.when(F.col("_name").isNull(), F.col(key)).otherwise(F.col("person_id")),
        "registrations": F.coalesce("registrations", F.lit(1).cast("bigint"))}).drop("_born", "_name")
