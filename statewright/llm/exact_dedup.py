"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of a fixed size.  Equal blocks get the same integer name and
different blocks different ones, because the names number the sorted distinct blocks.
Adjacent names are then paired and the sorted distinct pairs numbered in turn, which halves
the names of a document each time, until one is left.  Two documents are equal exactly when
they have the same number of blocks and the same last name.

A 64-bit hash decides only where a block's text is sorted.  Different texts that meet under
one hash are told apart by the text itself, so no hash collision can merge documents.
Only the first naming moves texts between machines, once, with repeats removed beforehand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.llm.tables import Workspace, with_row_ids

BLOCK_CHARS = 16_384
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _numbered(df: DataFrame, *order: str) -> DataFrame:
    """Distinct rows with an integer name each, in sorted order within a partition."""
    return df.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(work: Workspace, texts: DataFrame, block_chars: int, route: Callable[[Column], Column]) -> DataFrame:
    """(doc_id, digest, blocks, n, at, name): the name of each block of each document."""
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = (
        texts.withColumn("cut", F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut))
        .select("doc_id", "digest", F.size("cut").alias("blocks"), F.posexplode("cut").alias("at", "block"))
        .withColumn("route", route(F.col("block")))
    )
    # Usually one text for each route; the array is long only if hashes collide.
    sorted_texts = blocks.groupBy("route").agg(F.sort_array(F.collect_set("block")).alias("texts"))
    single = F.size("texts") == 1
    names = work.store(_numbered(
        sorted_texts.select("route", F.posexplode(F.when(single, F.array(F.lit(None).cast("string"))).otherwise(F.col("texts"))).alias("rank", "clash")),
        "route", "rank",
    ).drop("rank"))
    # n blocks have about n * n / 2**65 colliding hashes: a few, even for 10**10 blocks.
    clashing = F.broadcast(names.where("clash IS NOT NULL").select("route").distinct().withColumn("clashes", F.lit(True)))
    placed = blocks.join(clashing, "route", "left").withColumn("block", F.when(F.col("clashes"), F.col("block"))).drop("clashes")
    named = placed.join(names, "route").where("clash IS NULL OR clash = block")
    return work.store(named.select("doc_id", "digest", "blocks", F.col("blocks").alias("n"), "at", "name"))


def _name_pairs(work: Workspace, named: DataFrame) -> DataFrame:
    """Names for adjacent pairs of names; a last name without a partner is paired with -1."""
    even = F.col("at") % 2 == 0
    pairs = (
        named.groupBy("doc_id", "digest", "blocks", "n", F.floor(F.col("at") / 2).cast("int").alias("at"))
        .agg(F.max(F.when(even, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"))
    )
    names = work.store(_numbered(pairs.select("left", "right").distinct(), "left", "right"))
    halved = F.ceil(F.col("n") / 2).cast("int").alias("n")
    return work.store(pairs.join(names, ["left", "right"]).select("doc_id", "digest", "blocks", halved, "at", "name"))


def duplicate_groups(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
    route: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per document: doc_id, keep_id (the smallest id with an equal text),
    group_size, kept and text_sha256 of the normalised text.

    Texts are compared after each run of white space became one space.  A NULL text counts
    as empty, and empty texts are equal.  Rows that repeat both id and text are one
    document; rows that repeat an id with other texts are documents of their own.  Rows
    without an id cannot be named in the result and are left out.  Other columns are ignored.
    """
    work = Workspace(spark, "exact-dedup")
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"),
        F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ").alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    named = _name_blocks(work, texts, block_chars, route)
    longest = named.agg(F.max("n")).first()[0] or 1
    finished = [named.where("n = 1")]
    while longest > 1:
        named = _name_pairs(work, named.where("n > 1"))
        finished.append(named.where("n = 1"))
        longest = (longest + 1) // 2
    roots = finished[0]
    for more in finished[1:]:
        roots = roots.unionByName(more)
    roots = roots.select("doc_id", "digest", "blocks", "name").distinct()
    groups = work.store(roots.groupBy("blocks", "name").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return roots.join(groups, ["blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, columns unchanged: the one with the smallest id,
    or one without an id if the group has no other."""
    rows, row = with_row_ids(Workspace(spark, "exact-dedup"), docs)
    kept = duplicate_groups(spark, rows, id_col=row).where("kept").select(F.col("doc_id").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)
