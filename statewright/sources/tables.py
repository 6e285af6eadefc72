"""Declared schemas of the widget tables and readers that apply them.

Schemas are fixed: every reader passes its ``StructType`` to ``spark.read`` so nothing is
inferred, and a file with other column types fails at read time instead of drifting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("widget_id", T.LongType(), True),
        T.StructField("event_type_id", T.ShortType(), True),
        T.StructField("trip_id", T.IntegerType(), True),
        T.StructField("event_date", T.TimestampNTZType(), True),
        T.StructField("recorded_at", T.TimestampNTZType(), True),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("widget_id", T.LongType(), True),
        T.StructField("last_trip_id", T.IntegerType(), True),
        T.StructField("last_event_date", T.TimestampNTZType(), True),
        T.StructField("arrival_date", T.TimestampNTZType(), True),
        T.StructField("departure_date", T.TimestampNTZType(), True),
    ]
)

EVENT_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("event_type_id", T.ShortType(), True),
        T.StructField("event_type_code", T.StringType(), True),
        T.StructField("event_type_desc", T.StringType(), True),
    ]
)

# Latest time of each event type on every (widget, trip), and whether the last fold changed one.
TRIP_SCHEMA = T.StructType(
    [T.StructField("widget_id", T.LongType(), True), T.StructField("trip_id", T.IntegerType(), True)]
    + [T.StructField(c, T.TimestampNTZType(), True) for c in ("last_arrival", "last_arrival_cancel", "last_departure", "last_departure_cancel")]
    + [T.StructField("changed", T.BooleanType(), True)]
)

PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("key_name", T.StringType(), True),
        T.StructField("key_value", T.StringType(), True),
    ]
)

QUEUE_SCHEMA = T.StructType([T.StructField("widget_id", T.LongType(), True)])

# File name (without extension) and schema of each table in a tables folder.
TABLES = {
    "widget_events": EVENT_SCHEMA,
    "widget_state": STATE_SCHEMA,
    "event_types": EVENT_TYPE_SCHEMA,
    "load_params": PARAMS_SCHEMA,
    "refresh_queue": QUEUE_SCHEMA,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read files at ``path`` under a declared schema (Parquet by default, or CSV/JSON)."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


@dataclass(frozen=True)
class TableFolder:
    """A folder holding one Parquet file or directory per table, ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location(name), TABLES[name])

    @property
    def events(self) -> DataFrame:
        return self.read("widget_events")

    @property
    def state(self) -> DataFrame:
        return self.read("widget_state")

    @property
    def event_types(self) -> DataFrame:
        return self.read("event_types")

    @property
    def params(self) -> DataFrame:
        return self.read("load_params")

    @property
    def queue(self) -> DataFrame:
        return self.read("refresh_queue")
