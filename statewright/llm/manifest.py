"""A manifest that proves which rows a dataset holds: a tree of hashes with a proof per row.

The rows of each group form a binary tree in their order, and the groups' roots form a
further tree above them.  Whoever knows only the last root can check a row from its
*path*: the siblings met on the way up.

Every node carries the interval of row ranks that it covers.  A child's interval taken from
its parent's leaves the sibling's, which tells the sibling and its side.  Levels are handled
in bands of eight: a band cuts the ranks into buckets of 256 nodes, builds each bucket's
levels at once, and hands its top node to the next band.  On the way down, buckets are
joined with the band's node above that contains their interval, and inherit its path.  So a
row takes part in one join, however high the tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.llm.tables import Workspace, ranked

#: Levels that are built at once.
BAND = 8
WIDTH = 2**BAND


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value's length in bytes, a colon and the value, or - for NULL."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parents(nodes: Column) -> Column:
    """The level above: every two nodes, or a last one alone, under the hash of their digests."""

    def parent(i: Column) -> Column:
        left, right = F.get(nodes, 2 * i), F.get(nodes, 2 * i + 1)
        digest = F.sha2(F.concat(left["digest"], F.coalesce(right["digest"], F.lit(""))), 256)
        return F.struct(left["first"].alias("first"), F.coalesce(right["last"], left["last"]).alias("last"), digest.alias("digest"))

    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")), parent)


def _path(levels: Column, height: Column, at: Column) -> Column:
    """The siblings of a bucket's node number ``at`` up to the bucket's top."""
    steps = []
    for level in range(BAND):
        place = F.floor(at / 2**level).cast("int")
        nodes, parent = F.get(levels, F.lit(level)), F.get(F.get(levels, F.lit(level + 1)), F.floor(at / 2 ** (level + 1)).cast("int"))
        own = F.get(nodes, place)
        left = F.when(parent["first"] < own["first"], F.get(nodes, place - 1)["digest"])
        right = F.when(parent["last"] > own["last"], F.get(nodes, place + 1)["digest"])
        steps.append(F.struct(F.coalesce(left, F.lit("")).alias("left"), F.coalesce(right, F.lit("")).alias("right")))
    return F.slice(F.array(*steps), 1, height)


def _climb(work: Workspace, leaves: DataFrame, order: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over ``leaves`` (tree, digest and more); returns the bands, lowest first, and the roots."""
    kept = [c for c in leaves.columns if c not in ("tree", "digest")]
    nodes = ranked(work, leaves, "tree", *order).withColumn("first", F.col("rank")).withColumnRenamed("rank", "last")
    largest = nodes.agg(F.max("of")).first()[0] or 1
    bands: list[DataFrame] = []
    span = 1  # rows below each of the band's nodes
    while not bands or span < largest:
        members = F.sort_array(F.collect_list(F.struct("first", "last", "digest", *([] if bands else kept))))
        buckets = nodes.groupBy("tree", "of", F.floor(F.col("first") / (span * WIDTH)).alias("bucket")).agg(members.alias("members"))
        labels = F.transform("members", lambda m: F.struct(*[m[c].alias(c) for c in ("first", "last", "digest")]))
        levels = F.aggregate(
            F.slice(F.sequence(F.lit(1), F.lit(BAND)), 1, F.col("height")),
            F.array(labels),
            lambda built, _: F.concat(built, F.array(_parents(F.element_at(built, -1)))),
        )
        height = sum((F.ceil(F.col("of") / span) > 2**level).cast("int") for level in range(BAND))
        bands.append(work.store(buckets.withColumn("height", height).withColumn("levels", levels)))
        top = F.get(F.element_at("levels", -1), F.lit(0))
        nodes = bands[-1].select("tree", "of", *[top[c].alias(c) for c in ("first", "last", "digest")])
        span *= WIDTH
    return bands, nodes.drop("of")


def _descend(bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their paths, from the roots' (tree, first, last, path and more)."""
    more = [c for c in above.columns if c not in ("tree", "first", "last", "path")]
    for level, band in reversed(list(enumerate(bands))):
        within = F.floor(F.col("first") / WIDTH ** (level + 1))
        outer = above.select("tree", within.alias("bucket"), F.col("first").alias("_first"), F.col("last").alias("_last"), F.col("path").alias("_path"), *more)
        inside = (F.get("members", F.lit(0))["first"] >= F.col("_first")) & (F.element_at("members", -1)["last"] <= F.col("_last"))
        fields = [f.name for f in band.schema["members"].dataType.elementType]

        def with_path(member: Column, at: Column) -> Column:
            path = F.concat(_path(F.col("levels"), F.col("height"), at), F.col("_path"))
            return F.struct(*[member[f].alias(f) for f in fields], path.alias("path"))

        above = band.join(outer, ["tree", "bucket"]).where(inside).select("tree", *more, F.inline(F.transform("members", with_path)))
    return above.drop("first", "last")


def prove(spark: SparkSession, records: DataFrame, group: str, order: list[str], digest: str, keep: list[str]) -> DataFrame:
    """One row per record: ``keep``, group, digest, path, subroot (its group's root) and root.

    Within a group the leaves stand in ``order``, which must sort NULLs as it should; records
    that agree in it stand in the order of their digests.  Groups follow each other by the
    bytes of their names, a NULL group first.  A last node without a neighbour is hashed
    alone, and a tree of one record is its digest.  ``path`` lists from the leaf up what
    stands to the ``left`` and to the ``right``, empty if nothing does.
    """
    work = Workspace(spark, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree")  # = keeps an empty name apart from NULL
    columns = [F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)]
    sort_by = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    leaves = work.store(records.select(tree, F.col(digest).alias("digest"), *sort_by, *columns))
    bands, tops = _climb(work, leaves, [f"_o{i}" for i in range(len(order))] + ["digest"])
    upper, root = _climb(work, tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    named = _descend(upper, root.select("tree", "first", "last", no_path.alias("path"), F.col("digest").alias("root")))
    roots = tops.withColumnRenamed("digest", "subroot").join(named.select(F.col("name").alias("tree"), "path", "root"), "tree")
    found = _descend(bands, work.store(roots))
    name = F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1)).alias(group)
    return found.select(*[F.col(f"_k{i}").alias(c) for i, c in enumerate(keep)], name, F.col("digest").alias(digest), "path", "subroot", "root")


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf leads to."""
    return F.aggregate(path, digest, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
