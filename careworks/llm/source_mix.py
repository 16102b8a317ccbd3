"""Mixing sources to target weights by weighted fair queueing.

The documents of each source stand in a shuffled queue. A document's
virtual finish time is the size of its source's queue up to the middle of
it, divided by the source's target, so that a source ends at most half a
document away from its target. Documents of all sources are then taken
in the order of their finish times until the total budget is reached, so
every source advances towards its target at the same pace. A source whose
target is above its size is queued again, up to ``MAX_COPIES`` times.

Running totals need no task to hold a whole source: both orders are cut
into a fixed number of ranges, whose totals say where each range begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from careworks.llm.scratch import named, stored
from careworks.llm.words import WORD

#: How often a document may be taken at most.
MAX_COPIES = 3
#: Ranges that each order is cut into.
RANGES = 4096
#: Target weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)


def running_total(rows: DataFrame, within: list[str], part: Column, order: list[str]) -> DataFrame:
    """Add ``running``: the sum of ``size`` up to each row in ``order``, which ``part`` cuts into ranges."""
    rows = rows.withColumn("part", part)
    totals = rows.groupBy(*within, "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*within, "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("start"))
    so_far = Window.partitionBy(*within, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(starts, [*within, "part"])
            .withColumn("running", F.col("start") + F.sum("size").over(so_far)).drop("part", "start"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.0) -> DataFrame:
    """Target size of each source: (source, queue, source_size, target).

    The sources divide ``share`` of all sizes by weight. No target exceeds
    ``MAX_COPIES`` times its source's size, and the others divide what that
    leaves over. With sources in the order of the size they have per unit of
    weight, those that are capped come first, so one pass finds them.
    """
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
              .withColumn("cap", F.col("source_size") * F.lit(float(MAX_COPIES))))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(share)
              - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    ranked = totals.withColumns({"queue": F.row_number().over(order), "level": level})
    # The first source that its cap does not hold back sets the level for all that follow.
    open_level = F.min_by("level", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("queue"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(open_level * F.col("weight"), F.col("cap")))
    return ranked.select("source", "queue", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, key: str = "doc_id",
             source: str = "source", text: str = "text") -> DataFrame:
    """How often the mix takes each document: (key, source, size, source_size, target, copies).

    A size is a number of words; null texts have none. Rows that share an ID
    and a source are one document. ``weights`` has one row per source
    (source, weight); documents of sources that it lacks are left out. The
    order of a queue comes from a hash of the IDs, so a rerun takes the same.
    """
    sizes = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                               F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                   .groupBy("key", "source").agg(F.sum("size").alias("size")))
    targets = stored(source_targets(sizes, weights, share))
    queued = (sizes.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
              .drop("named").withColumn("place", F.xxhash64("key")))
    queued = running_total(queued, ["queue"], F.shiftright("place", 52), ["place", "key"])
    middle = F.col("copy") * F.col("source_size") + F.col("running") - F.col("size") / 2
    copies = (queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(MAX_COPIES - 1))))
              .withColumn("finish", F.coalesce(F.try_divide(middle, "target"), F.lit(0.0))))
    finish = F.col("finish")
    ordered = running_total(copies.drop("running").withColumn("all", F.lit(0)), ["all"],
                            F.floor(finish / (finish + 1) * RANGES), ["finish", "place", "queue", "copy"])
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    return (ordered.groupBy("key", "source", "size", "source_size", "target")
            .agg(F.count_if(F.col("running") <= F.lit(budget)).alias("copies")).withColumnRenamed("key", key))


def even_weights(docs: DataFrame, source: str = "source") -> DataFrame:
    """``WEIGHTS`` dealt to the sources in the order of their names, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), place % len(WEIGHTS) + 1)
    return docs.select(F.col(source).alias("source")).distinct().withColumn("weight", weight)


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the corpus's size takes from every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return plan_mix(docs, even_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The documents of the mix with a ``copy`` number; one taken three times has three rows.

    A column ``copy`` that the documents already have is replaced.
    """
    plan = (plan_mix(docs, even_weights(docs, source), key=key, source=source).where("copies > 0")
            .select(F.col(key).alias("taken_key"), F.col("source").alias("taken_source"), "copies"))
    same = docs[key].eqNullSafe(plan["taken_key"]) & docs[source].eqNullSafe(plan["taken_source"])
    return docs.join(plan, same).select(*(named(docs, c) for c in docs.columns if c != "copy"),
                                        F.explode(F.sequence(F.lit(1), plan["copies"].cast("int"))).alias("copy"))
