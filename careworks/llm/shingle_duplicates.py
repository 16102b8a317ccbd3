"""Near-duplicate documents by the words they share, found with circulant MinHash.

A document stands for its set of two-word shingles, and two documents are
linked if their sets are at least 80% alike. Shingles are dealt to places on
a circle by one permutation; a second one gives each place a rank. Turning the
ranks by one place at a time yields all coordinates of the signature: the
smallest rank under the set's places. Bands of coordinates bring candidates
together, and full sets decide about every link.

Candidates form clusters, which each set joins once. A cluster is compared in
one task, or block against block if it is large. Inside, links are only sought
from what is already connected to what is not yet, so a group of copies
costs as many comparisons as it has members, and no list of pairs arises.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from careworks.llm.components import connected_components
from careworks.llm.scratch import named, stored
from careworks.llm.words import STEP, Words, blocks, mixed

#: How alike two sets must be to be linked: shared shingles in a hundred of both.
MIN_PERCENT = 80
#: Two sets that are 80% alike share none of the bands once in 860,000 times, and more similar ones less often.
BANDS, BAND_ROWS = 45, 6
#: Places on the circle, and the seed of its permutations.
PLACES, SEED = 1 << 20, 11
#: Most shingles in one block of a cluster; two blocks meet in a task.
BLOCK_SHINGLES = 1 << 20


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted hashes of the different shingles of each text; A-Z count as a-z.

    A single word is a shingle of its own; without words a set is empty.
    """
    words = Words(texts)
    distinct = words.distinct.cast(pa.large_binary()).to_pylist()
    hashes = np.array([xxhash.xxh64_intdigest(word.lower()) for word in distinct], np.uint64)[words.ids]
    pairs = mixed(hashes[:-1] * STEP + hashes[1:]) if len(hashes) else hashes
    out = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        own = np.sort(pairs[start:end - 1]) if end - start > 1 else mixed(hashes[start:end])
        out.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return out


class Circle:
    """The two permutations, the second one repeated at its end so that it can be turned."""

    def __init__(self):
        draw = np.random.default_rng(SEED)
        self.place = draw.permutation(PLACES).astype(np.int32)
        ranks = draw.permutation(PLACES).astype(np.uint32)
        self.turned = np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[:BANDS * BAND_ROWS]), BANDS * BAND_ROWS)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Smallest rank under the set's places for each turn; a long set is taken piece by piece."""
        places = self.place[shingles & np.uint64(PLACES - 1)]
        least = self.turned[places[:2048]].min(axis=0)
        for start in range(2048, len(places), 2048):
            np.minimum(least, self.turned[places[start:start + 2048]].min(axis=0), out=least)
        return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = signatures.reshape(len(signatures), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(BAND_ROWS):
        keys = mixed(keys * STEP + bands[:, :, k])
    return keys


PRINTED = "code long, n_shingles long, bands array<long>, packed binary"


def with_signatures(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, code, n_shingles, bands, packed): ``code`` stands for the set.

    Only the first of equal sets in a task carries its bands and its
    compressed text, so what very many documents copy is sent once a task.
    """
    rows = docs.select(named(docs, key).alias("key"), named(docs, text).alias("text"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        circle, seen, pack = Circle(), set(), zstandard.ZstdCompressor(level=3).compress
        for block in blocks(batches):
            texts = block.column("text")
            sets = shingle_sets(texts)
            codes = np.array([mixed(own + STEP).sum() for own in sets], np.uint64)
            bands, packed = [None] * len(sets), [None] * len(sets)
            new = []
            for k, (own, code) in enumerate(zip(sets, codes.tolist())):
                if len(own) and code not in seen:
                    seen.add(code)
                    new.append(k)
                    packed[k] = pack(texts[k].as_py().encode())
            if new:
                for k, keys in zip(new, band_keys(np.array([circle.signature(sets[k]) for k in new]))):
                    bands[k] = keys.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.array(codes.view(np.int64)), pa.array(map(len, sets), pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.binary())],
                ["key", "code", "n_shingles", "bands", "packed"])

    return rows.mapInArrow(add, f"key {dict(rows.dtypes)['key']}, {PRINTED}")


def candidate_links(printed: DataFrame) -> DataFrame:
    """(a, b): each set with the smallest code in each of its bands, itself left out."""
    def hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub = None, None  # the band that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            band, code = batch.column("band").to_numpy(), batch.column("code").to_numpy()
            first = np.flatnonzero(np.append(True, band[1:] != band[:-1]))
            smallest = code[first]
            if band[0] == last:
                smallest[0] = hub
            last, hub = band[-1], smallest[-1]
            smallest = np.repeat(smallest, np.diff(first, append=len(band)))
            other = smallest != code
            yield pa.RecordBatch.from_arrays([pa.array(code[other]), pa.array(smallest[other])], ["a", "b"])

    rows = printed.where("bands is not null").select("code", F.explode("bands").alias("band"))
    return (rows.repartition("band").sortWithinPartitions("band", "code").mapInArrow(hubs, "a long, b long").distinct())


def connecting_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets which any chain of links connects, by their positions."""
    size = np.array([len(own) for own in sets])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(size)
    mark, found = np.zeros(len(values), bool), []
    rest = np.arange(len(sets))  # not yet connected to anything looked at, with their shingles
    shingles, starts = ids, ends - size
    reached = []
    while len(rest):
        if not reached:
            reached.append(int(rest[0]))
            keep = np.arange(len(rest)) > 0
        else:
            here = reached.pop()
            own = ids[ends[here] - size[here]:ends[here]]
            mark[own] = True
            shared = np.add.reduceat(mark[shingles], starts, dtype=np.int64)
            mark[own] = False
            near = 100 * shared >= MIN_PERCENT * (size[here] + size[rest] - shared)
            found += [(here, other) for other in rest[near].tolist()]
            reached += rest[near].tolist()
            keep = ~near
        if not keep.all():
            shingles = shingles[np.repeat(keep, size[rest])]
            rest = rest[keep]
            starts = np.cumsum(size[rest]) - size[rest]
    return found


def verified_links(printed: DataFrame, candidates: DataFrame) -> DataFrame:
    """(a, b): links between full sets that connect all sets of ``MIN_PERCENT`` or more in a candidate cluster."""
    member = candidates.select(F.col("node").alias("code"), F.col("root").alias("cluster")).unionByName(
        candidates.select(F.col("root").alias("code"), F.col("root").alias("cluster")).distinct())
    packed = printed.where("packed is not null").select("code", "n_shingles", "packed")
    texts = stored(packed.hint("merge").join(member, "code"))  # both sides grow with the documents
    n_blocks = texts.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n"))
    block = F.pmod(F.xxhash64("code"), F.col("n")).cast("int")
    dealt = (texts.join(n_blocks, "cluster").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
             .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "code", "packed", "n").where("n = 1 or low < high").drop("n"))

    def compare(table: pa.Table) -> pa.Table:
        codes, first = np.unique(table["code"].to_numpy(), return_index=True)
        unpack = zstandard.ZstdDecompressor().decompress
        packed, sets = table["packed"].take(pa.array(first)), []
        for start in range(0, len(codes), 1024):
            sets += shingle_sets(pa.array([unpack(one).decode() for one in packed.slice(start, 1024).to_pylist()]))
        links = np.array(connecting_links(sets), np.int64).reshape(-1, 2)
        return pa.table({"a": codes[links[:, 0]], "b": codes[links[:, 1]]})

    return dealt.groupBy("cluster", "low", "high").applyInArrow(compare, "a long, b long")


def shingle_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept): the smallest ID of all documents that links lead to.

    Documents without words have no shingles and are linked with nothing.
    ``kept`` marks the document that gives its group the ID. Repeated rows
    return as often as they come; rows without an ID are grouped like others,
    and a group that has no ID at all has a null component.
    """
    printed = stored(with_signatures(docs, key, text))
    links = verified_links(printed, connected_components(candidate_links(printed)))
    roots = connected_components(links)
    least = printed.where("n_shingles > 0").groupBy("code").agg(F.min("key").alias("least"))
    rooted = stored(least.join(roots, F.col("code") == F.col("node"), "left")
                    .select("code", "least", F.coalesce("root", "code").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    member = rooted.join(groups, "root").select("code", "component_id")
    alone = F.col("n_shingles") == 0
    component = F.when(alone, F.col("key")).otherwise(F.col("component_id"))
    return (printed.select("key", "code", "n_shingles").join(member, "code", "left")
            .select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                    F.col("key").eqNullSafe(component).alias("kept")))


def document_shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, by shared two-word shingles."""
    return shingle_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
