"""Near-duplicate documents by minhash with tensored banding, confirmed on full sets.

A document is the set of its runs of five words.  Plain banding would need a fresh group of
minhashes for each of its hash tables.  Tensoring makes two small collections of half keys
and forms a table key from every pair of them: 100 tables of 4 minhashes each cost 40
minhashes instead of 400.  At the least similarity of 0.75 a pair shares a key with a
probability above 0.999.

Documents with equal sets are first reduced to one.  Within a bucket all members are
compared with its smallest one only, which keeps the pairs linear.  Members that are still
in another component than the rest of their bucket are then compared with all of it, in
blocks and without forming pairs, so no link between candidates is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from statewright.llm.components import components
from statewright.llm.hashing import mix
from statewright.llm.tables import Workspace, with_row_ids

SHINGLE_WORDS = 5
PERCENT = 75
HALF_KEYS, HALF_SIZE = 10, 2
#: Members of a block when the rest of a bucket is compared; bounds a task's memory.
BLOCK = 1_000
REMEMBERED = 500_000
_SEEDS = np.random.default_rng(7).integers(0, 2**64, size=(2, 2 * HALF_KEYS * HALF_SIZE), dtype=np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


_word_hashes = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; of all words if there are fewer.
    Words lie between ASCII white space, with A to Z in lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.full(runs, min(len(words), SHINGLE_WORDS), np.uint64)
    for k in range(min(len(words), SHINGLE_WORDS)):
        total = mix(total ^ hashes[k : k + runs])
    return np.unique(total)


def half_keys(values: np.ndarray) -> np.ndarray:
    """Two collections of half keys, each the hash of ``HALF_SIZE`` minhashes."""
    xor, times = _SEEDS[0], _SEEDS[1] | np.uint64(1)
    least = np.full(len(times), 2**64 - 1, np.uint64)
    for start in range(0, len(values), 4096):
        hashed = (values[start : start + 4096, None] ^ xor) * times
        least = np.minimum(least, (hashed ^ (hashed >> np.uint64(32))).min(axis=0))
    pairs = least.reshape(-1, HALF_SIZE)
    key = np.arange(len(pairs), dtype=np.uint64)
    for column in pairs.T:
        key = mix(key ^ column)
    return key.view(np.int64)


def _sketch(text: Column) -> Column:
    @F.pandas_udf("size long, set binary, halves array<long>")
    def sketched(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            sets = map(shingles, batch)  # one at a time in memory
            rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), half_keys(s) if len(s) else None) for s in sets]
            yield pd.DataFrame(rows, columns=["size", "set", "halves"])

    return sketched(text)


def _shingle_column(text: Column) -> Column:
    @F.pandas_udf(ArrayType(LongType()))
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).view(np.int64) for t in texts], dtype="object")

    return hashed(text)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("items_a"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("items_b"))
    both, one, other = F.size(F.array_intersect("items_a", "items_b")), F.size("items_a"), F.size("items_b")
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (one + other - both)).select("a", "b")


def _linked_components(percent: int):
    """For a block of members and a block of queries: pairs of components with a link."""

    def compare(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: set[tuple[int, int]] = set()
        if len(members) and len(queries):
            sizes = members["items"].map(len).to_numpy()
            values = np.concatenate(members["items"].to_list())
            order = np.argsort(values, kind="stable")
            values, owner = values[order], np.repeat(np.arange(len(members)), sizes)[order]
            of = members["component"].to_numpy()
            for own, items in zip(queries["component"], queries["items"]):
                low, high = np.searchsorted(values, items, "left"), np.searchsorted(values, items, "right")
                counts = high - low
                at = np.repeat(high - counts.cumsum(), counts) + np.arange(counts.sum())
                both = np.bincount(owner[at], minlength=len(members))
                near = 100 * both >= percent * (sizes + len(items) - both)
                found.update((own, other) for other in np.unique(of[near]) if other != own)
        return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")

    return compare


def _dealt(everyone: DataFrame, outside: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``block`` of members and a ``turn`` of outsiders, so that each
    outsider meets every member of its ``main`` group once.  A member is copied once for
    each ``BLOCK`` outsiders and an outsider once for each ``BLOCK`` members: a large group
    beside a few outsiders is not multiplied."""
    count = lambda df, name: df.groupBy("main").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
    sizes = count(everyone, "blocks").join(count(outside, "turns"), "main")
    one = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    stored = everyone.join(sizes, "main").withColumn("block", one("blocks")).withColumn("turn", each("turns"))
    asked = outside.join(sizes, "main").withColumn("turn", one("turns")).withColumn("block", each("blocks"))
    return stored, asked


def _rest_of_buckets(work: Workspace, members: DataFrame, label: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that meet in a bucket but were not linked by its smallest
    member.  ``members`` has the buckets of three or more."""
    placed = work.store(members.join(label, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component")))
    main = work.store(placed.groupBy("key").agg(F.min("component").alias("main"), F.max("component").alias("last")).where("main < last"))
    outside = work.store(placed.join(main, "key").where("component != main").select("main", "node", "component").distinct())
    mains = outside.select("main").distinct()
    known = label.unionByName(mains.select(F.col("main").alias("node"), F.col("main").alias("component"))).distinct()
    inside = known.join(mains, F.col("component") == F.col("main")).select("main", "node", "component")
    everyone = work.store(inside.unionByName(outside))
    stored, asked = _dealt(everyone, outside)
    columns = [F.col(c).alias(c) for c in ("main", "block", "turn", "component", "items")]  # as columns of each side's own
    with_items = lambda df: df.join(sets, "node").select(*columns).groupBy("main", "block", "turn")
    return with_items(stored).cogroup(with_items(asked)).applyInPandas(_linked_components(percent), "a long, b long")


def _joined(label: DataFrame, merged: DataFrame) -> DataFrame:
    """Each node's component after ``merged`` has joined some of the components; documents that
    were alone until then are only in ``merged``."""
    target = merged.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    moved = label.join(target, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))
    return moved.unionByName(merged.join(label, "node", "left_anti"))


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets share at least ``percent`` hundredths of their
    union; component_id is the smallest id reachable over links, and that document is kept.
    A text without words (NULL, empty or blank) has no shingles and is linked with nothing.
    Rows that repeat an id are one document, linked by any of its texts; exact repeats give
    one row.  Rows without an id are left out, and other columns are ignored.
    """
    work = Workspace(spark, "near-dedup")
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sketches = work.store(docs.select("doc_id", _sketch(F.col("text")).alias("s")).select("doc_id", "s.*"))
    nodes = work.store(sketches.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("node")))
    shown = sketches.join(nodes, (sketches["doc_id"] == nodes["node"]) & (sketches["set"] == nodes["set"])).select("node", "halves").distinct()

    halves = F.col("halves")
    buckets = shown.select("node", F.explode(F.slice(halves, 1, HALF_KEYS)).alias("first"), F.slice(halves, HALF_KEYS + 1, HALF_KEYS).alias("rest"))
    buckets = buckets.select("node", "first", F.explode("rest").alias("second")).select("node", F.xxhash64("first", "second").alias("key"))
    shared = work.store(buckets.groupBy("key").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("members")).where("members > 1"))
    members = work.store(buckets.join(shared, "key"))

    pairs = work.store(members.where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct())
    needed = members.select("node").distinct()
    texts = docs.join(needed, docs["doc_id"] == needed["node"]).select("node", _shingle_column(F.col("text")).alias("items"))
    sets = work.store(texts)
    links = work.store(_confirmed(pairs, sets, percent))
    label = components(work, links)
    more = work.store(_rest_of_buckets(work, members.where("members > 2").select("key", "node"), label, sets, percent))
    if not more.isEmpty():
        label = work.store(_joined(label, components(work, more)))

    found = work.store(nodes.join(label, "node", "left").select("set", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "size", "set").distinct().join(found, "set", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each component, columns unchanged: the one with the smallest id, or one
    without an id if the component has no other.  Different texts under one id are documents
    of their own."""
    rows, row = with_row_ids(Workspace(spark, "near-dedup"), docs)
    kept = near_duplicates(spark, rows.select(F.col(row).alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)
