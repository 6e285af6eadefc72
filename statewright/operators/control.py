"""The control table: text key/value pairs holding the refresh bookmark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statewright.functions.timestamps import parse_bookmark

LAST_LOAD = "WidgetLastLoadDate"
INITIAL_LOAD = "WidgetLoadInitialDate"


def as_timestamps(params: DataFrame) -> DataFrame:
    """Every control row with its value read as a timestamp where it is date text."""
    return params.select("key_name", parse_bookmark(F.col("key_value")).alias("as_timestamp"))


def bookmark_value(params: DataFrame, key: str = LAST_LOAD) -> dt.datetime | None:
    """The control value under ``key`` as a time; None when missing, NULL or not a date.

    The key is unique, so at most one row reaches the driver."""
    rows = as_timestamps(params.where(F.col("key_name") == F.lit(key))).limit(1).collect()
    return rows[0].as_timestamp if rows else None


def with_value(params: DataFrame, key: str, value: str | None) -> DataFrame:
    """The control table with ``key`` set to ``value``, added when missing."""
    spark = params.sparkSession
    replacement = spark.createDataFrame([(key, value)], params.schema)
    return params.where(F.col("key_name") != F.lit(key)).unionByName(replacement)
