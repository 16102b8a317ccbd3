"""Groups of at least k rows with like values, for publishing records that single nobody out.

Rows are grouped by the columns that could identify someone, each cut at
values between them. Only how often each combination of values occurs matters
for that, so rows are counted by combination first.

1. The combinations are cut into blocks column by column, from the counts of
   one column's values at a time. A block's size is bounded by the number of
   different values, not by that of rows.
2. Each block is cut on in one task, in halves as even as can be, for as long
   as some cut leaves k rows on both sides.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careworks.session import work_dir

# Rows that a block should hold.
BLOCK_ROWS = 100_000
# What a kept-apart column says where a group mixes its values.
MIXED = "*"
ENDS = ("_from", "_to")


def _cut_into_blocks(cells: DataFrame, block: list[str], column: str, size: int, k: int) -> DataFrame:
    """Add the block that each value of ``column`` falls into, of about ``size`` and at least ``k`` rows with a value.

    Rows without a value go to the first block.
    """
    counts = (cells.where(F.col(column).isNotNull()).groupBy(*block, column).agg(F.sum("_rows").alias("_n")))
    in_order = Window.partitionBy(*block, F.lit(0)).orderBy(column)
    before = F.coalesce(F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    size_of = F.sum("_n").over(Window.partitionBy(*block, "_block"))
    # A block that is too small joins the one before it. The first one never is, unless it is the only one.
    large = F.max(F.when(F.col("_size") >= k, F.col("_block"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    places = (counts.withColumn("_block", F.floor(before / size)).withColumn("_size", size_of)
              .withColumn("_block", large))
    return (cells.join(places.select(*block, column, "_block"), [*block, column], "left")
            .withColumn(f"block_{column}", F.coalesce("_block", F.lit(0))).drop("_block"))


def best_cut(values: np.ndarray, rows: np.ndarray, k: int) -> tuple[int, int] | None:
    """(rows on the smaller side, first value of the upper side) of the most even cut with k rows on each side.

    ``values`` are numbers, -1 for none; rows without a value count for neither side.
    """
    counts = np.bincount(values[values >= 0], rows[values >= 0])
    below = np.cumsum(counts)
    if not len(below):
        return None
    smaller = np.minimum(below, below[-1] - below)
    at = int(smaller.argmax())
    return (int(smaller[at]), at + 1) if smaller[at] >= k else None


def cut_fully(columns: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """A group number for each combination of values, no group being cuttable further.

    Rows without a value go to the lower side.
    """
    groups, found, open_parts = np.zeros(len(rows), np.int64), 0, [np.arange(len(rows))]
    while open_parts:
        part = open_parts.pop()
        # Number the part's own values, so that a small part costs little.
        numbers = [np.unique(c[part], return_inverse=True)[1] - (c[part].min() < 0) for c in columns]
        cuts = [(cut, values) for values in numbers if (cut := best_cut(values, rows[part], k))]
        if cuts:
            (_, start), values = max(cuts, key=lambda c: c[0][0])
            open_parts += [part[values < start], part[values >= start]]
        else:
            groups[part] = found
            found += 1
    return groups


def _ranges(codes: np.ndarray, uniques: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest value in each row's group, None without any value."""
    low = np.full(groups.max() + 1, len(uniques))
    high = np.full(groups.max() + 1, len(uniques))
    known = codes >= 0
    np.minimum.at(low, groups[known], codes[known])
    high[low < len(uniques)] = -1
    np.maximum.at(high, groups[known], codes[known])
    values = np.append(np.asarray(uniques, object), None)
    return values[low][groups], values[high][groups]


def _group_block(keep_apart: str, cut: list[str], blocks: list[str], k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def group(cells: pd.DataFrame) -> pd.DataFrame:
        # Sorted, so that a task that runs again gives the same groups.
        cells = cells.sort_values("_cell", ignore_index=True)
        # Only a whole table can be this small.
        if cells["_rows"].sum() < k:
            return pd.DataFrame()
        codes = {c: pd.factorize(cells[c], sort=True) for c in cut}
        numbers = cut_fully([found for found, _ in codes.values()], cells["_rows"].to_numpy(), k)
        name = "-".join(str(cells[b].iloc[0]) for b in blocks)
        out = pd.DataFrame({"_cell": cells["_cell"], "group_id": [f"{name}-{n}" for n in numbers]})
        kinds = cells[keep_apart].groupby(numbers).nunique(dropna=False).to_numpy()[numbers]
        out[keep_apart] = cells[keep_apart].where(kinds == 1, MIXED)
        for c, (found, uniques) in codes.items():
            out[c + ENDS[0]], out[c + ENDS[1]] = _ranges(found, uniques, numbers)
        return out
    return group


def anonymous_groups(df: DataFrame, keep_apart: str, cut: list[str], k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replace the identifying columns by what they are in a group of at least ``k`` rows.

    Adds ``group_id``. Columns in ``cut`` become ranges, ``<column>_from`` and
    ``<column>_to``, and no value of theirs can divide a group further. Rows
    with different values of the text ``keep_apart`` share a group only where
    there are too few of one; it is then ``*``. Fewer than ``k`` rows give none.
    ``df`` is read twice.
    """
    cell = F.to_json(F.struct(keep_apart, *cut))
    # NULL is a value of its own here.
    kind = F.coalesce(F.concat(F.lit("="), keep_apart), F.lit(""))
    cells = df.groupBy(keep_apart, *cut).agg(F.count("*").alias("_rows")).withColumns({"_cell": cell, "_kind": kind})
    folder, blocks = work_dir(df.sparkSession, "anonymous_groups"), []
    for column, size in [("_kind", k), *((c, max(k, block_rows)) for c in cut)]:
        # Written at each step, because the next one reads it twice.
        path = f"{folder}/{column}"
        _cut_into_blocks(cells, blocks, column, size, k).write.parquet(path)
        cells = df.sparkSession.read.parquet(path)
        blocks.append(f"block_{column}")
    ends = "".join(f", {c}{end} {df.schema[c].dataType.simpleString()}" for c in cut for end in ENDS)
    groups = cells.groupBy(*blocks).applyInPandas(_group_block(keep_apart, cut, blocks, k),
                                                  f"_cell string, group_id string, {keep_apart} string{ends}")
    return df.withColumn("_cell", cell).drop(keep_apart, *cut).join(groups, "_cell").drop("_cell")
