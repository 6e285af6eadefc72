"""Reading the corpus tables and writing tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statewright.session import new_workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case and every other character as it is; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = ~text.rlike(r"[^\x00-\x7F]")
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def fold(key: Column, parts: int) -> Column:
    """The part of a fixed split that a key belongs to: crc32 of its text, modulo."""
    return F.crc32(key.cast("string").cast("binary")) % parts


class Workspace:
    """A new folder under the shared checkpoint folder for one run's intermediate tables.

    Writing a table and reading it back cuts the lineage, so an executor lost later costs
    only the tasks that it was running."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.count = spark, new_workspace(spark, label), 0

    def store(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def with_row_ids(work: Workspace, docs: DataFrame) -> tuple[DataFrame, str]:
    """One row for each distinct pair of doc_id and text, with a unique number that rises with
    the id, and the name of its column.  Rows without an id come last.  Ids that are unique serve as they are,
    so that texts are moved only if some are not."""
    row, mark = free_name(docs, "_row"), free_name(docs, "_mark")
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("doc_id IS NULL OR rows > 1")
    if unclear.isEmpty():
        return docs.withColumn(row, F.col("doc_id")), row
    marked = docs.withColumn(mark, F.coalesce(F.sha2("text", 256), F.lit("")))
    single = work.store(marked.dropDuplicates(["doc_id", mark]))
    return work.store(single.orderBy(F.asc_nulls_last("doc_id"), mark).withColumn(row, F.monotonically_increasing_id()).drop(mark)), row


def ranked(work: Workspace, rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``rank``, each row's place in its group from 0 on, and ``of``, the group's size.

    The rows are sorted over all partitions, so a group may be of any size.  Every stretch of
    a group within a partition then needs only the number of the group's rows before it.
    ``rows`` is read twice, for the sort's bounds and for the sort.  The group must not be NULL.
    """
    part = F.shiftright("_at", 33).alias("_part")
    placed = work.store(rows.orderBy(group, *order).withColumn("_at", F.monotonically_increasing_id())).withColumn("_part", part)
    stretches = placed.groupBy(group, "_part").agg(F.min("_at").alias("_from"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select(
        group, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_from")).alias("_shift"), F.sum("_n").over(Window.partitionBy(group)).alias("of")
    )
    return placed.join(starts, [group, "_part"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")
