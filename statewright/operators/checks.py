"""Key, reference and NULL checks, run as jobs because Parquet enforces none of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str], count_distinct_rows: bool = False) -> DataFrame:
    """Key values held by two or more rows, with ``row_count``.

    Grouping treats NULL as equal to NULL.  With ``count_distinct_rows``, also
    ``distinct_rows``: how many of those rows differ in some column (NULLs equal).
    The counts are combinable, so repeated rows are pre-aggregated before the shuffle.
    """
    aggs = [F.count("*").alias("row_count")]
    if count_distinct_rows:
        aggs.append(F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
    return df.groupBy(*keys).agg(*aggs).where(F.col("row_count") > 1)


def unknown_references(child: DataFrame, parent: DataFrame, key: str, distinct_of: str) -> DataFrame:
    """Values of ``key`` in ``child`` that ``parent`` lacks, with ``row_count`` and the
    number of distinct ``distinct_of`` values among those rows.

    The child is first reduced to one row per key value, so the anti-join sees only as
    many rows as there are distinct keys."""
    per_key = child.groupBy(key).agg(
        F.count("*").alias("row_count"), F.count_distinct(distinct_of).alias("widgets")
    )
    return per_key.join(parent.select(key).distinct(), key, "left_anti")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column, in the given order: (column_name, nulls).  One pass."""
    totals = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls")) for c in columns]
    return totals.select(F.explode(F.array(*entries)).alias("_e")).select("_e.column_name", "_e.nulls")
