"""Jobs that load, clean and lay out the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statewright.operators.control import as_timestamps
from statewright.plans.common import tables
from statewright.session import new_workspace
from statewright.sources import ingest
from statewright.sources.store import SnapshotTable
from statewright.sources.tables import EVENT_SCHEMA, STATE_SCHEMA, read_table
from statewright.spec import WIDGETS as S

LAID_OUT_EVENT_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("event_day", T.DateType(), True)])

# What each event type id means, by id: 1 arrival, 2 its cancellation, 3 departure,
# 4 its cancellation.
TYPE_MEANINGS = {1: "arrival", 2: "arrival_cancel", 3: "departure", 4: "departure_cancel"}


def bulk_load_events(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load the raw feed under its declared schema into a new log table: one row per
    valid entry, recorded at its earliest delivery; invalid rows are set aside."""
    folder = tables(spark, tables_dir)
    raw = read_table(spark, folder.location("widget_events"), EVENT_SCHEMA, fmt)
    root = new_workspace(spark, "bulk-load")
    log = SnapshotTable(spark, f"{root}/widget_events", EVENT_SCHEMA)
    quarantine = SnapshotTable(spark, f"{root}/rejected_events", EVENT_SCHEMA)
    return ingest.bulk_load(raw, folder.event_types, log, quarantine)


def dedupe_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated rows collapsed to one, with ``copies``; written as a new table."""
    log = tables(spark, tables_dir).events
    deduped = log.groupBy(*S.log_columns).agg(F.count("*").alias("copies"))
    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField("copies", T.LongType(), False)])
    table = SnapshotTable(spark, f"{new_workspace(spark, 'dedupe')}/widget_events", schema)
    table.write(deduped)
    return table.read()


def layout_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the log partitioned by event day, rows ordered by widget and time.

    Range partitioning on (day, widget, time) gives each write task a contiguous slice, so a
    busy day, or a busy widget within it, is spread over several files instead of one task,
    and each file covers a narrow widget range that Parquet statistics can skip."""
    log = tables(spark, tables_dir).events.withColumn("event_day", F.to_date(F.col(S.event_time)))
    table = SnapshotTable(spark, f"{new_workspace(spark, 'event-layout')}/widget_events", LAID_OUT_EVENT_SCHEMA)
    table.write(
        log.repartitionByRange("event_day", S.entity, S.event_time),
        partition_by=["event_day"],
        sort_within=["event_day", S.entity, S.event_time],
    )
    return table.read()


def layout_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the stored state ordered by last trip within files.

    Parquet keeps min and max statistics per row group for every column, so lookups by
    trip skip files, and the statistics on arrival and departure times stay tight for
    range queries."""
    state = tables(spark, tables_dir).state
    table = SnapshotTable(spark, f"{new_workspace(spark, 'state-layout')}/widget_state", STATE_SCHEMA)
    table.write(
        state.repartitionByRange(S.last_trip, S.arrival),
        sort_within=[S.last_trip, S.arrival, S.departure],
    )
    return table.read()


def event_type_lookup(spark: SparkSession, tables_dir: str, view_name: str = "event_type_lookup") -> DataFrame:
    """The event type lookup with each id's meaning, published as a temporary view."""
    types = tables(spark, tables_dir).event_types
    meaning = F.lit(None).cast("string")
    for code, name in sorted(TYPE_MEANINGS.items(), reverse=True):
        meaning = F.when(F.col(S.event_type) == F.lit(code), F.lit(name)).otherwise(meaning)
    types.select(S.event_type, "event_type_code", "event_type_desc", meaning.alias("meaning")).createOrReplaceTempView(
        view_name
    )
    return spark.table(view_name)


def read_load_bookmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each control row with its value read as a timestamp where it is date text."""
    return as_timestamps(tables(spark, tables_dir).params)
