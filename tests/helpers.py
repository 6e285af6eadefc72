"""Shared test helpers: row comparison, DuckDB reference runs, small event logs."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession

from statewright.sources.store import WidgetStore
from statewright.sources.tables import EVENT_SCHEMA, PARAMS_SCHEMA, QUEUE_SCHEMA, STATE_SCHEMA

TABLES = ["widget_events", "widget_state", "event_types", "load_params", "refresh_queue"]
BASE = dt.datetime(2025, 2, 1)
CODES = {"A": 1, "xA": 2, "L": 3, "xL": 4}


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def spark_bag(df: DataFrame) -> collections.Counter:
    return bag(df.collect())


def duck_bag(sql: str, tables_dir: str) -> collections.Counter:
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{tables_dir}/{table}.parquet'")
    return bag(con.sql(sql).fetchall())


def minute(m: float | None) -> dt.datetime | None:
    return None if m is None else BASE + dt.timedelta(minutes=m)


def parse_events(widget: int, text: str) -> list[tuple]:
    """``"A1@10 xL2@30"``: arrival on trip 1 at minute 10, departure cancel on trip 2 at
    minute 30, after 2025-02-01 00:00.  Recorded when they happen."""
    rows = []
    for token in text.split():
        kind_trip, at = token.split("@")
        kind = kind_trip.rstrip("0123456789")
        trip = int(kind_trip[len(kind):])
        rows.append((widget, CODES[kind], trip, minute(float(at)), minute(float(at))))
    return rows


def events_df(spark: SparkSession, spec: dict[int, str]) -> DataFrame:
    rows = [r for widget, text in spec.items() for r in parse_events(widget, text)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def state_row(widget, trip, last, arrival, departure):
    return (widget, trip, minute(last), minute(arrival), minute(departure))


def write_tables(spark: SparkSession, folder: str, events=None, state=None, queue=None, params=None, event_types=None) -> str:
    """Write the given tables as ``<name>.parquet`` under ``folder``."""
    def put(name, df):
        if df is not None:
            df.write.parquet(f"{folder}/{name}.parquet")

    put("widget_events", events)
    put("widget_state", state if state is None or isinstance(state, DataFrame) else spark.createDataFrame(state, STATE_SCHEMA))
    put("refresh_queue", queue if queue is None or isinstance(queue, DataFrame) else spark.createDataFrame([(q,) for q in queue], QUEUE_SCHEMA))
    put("load_params", params if params is None or isinstance(params, DataFrame) else spark.createDataFrame(params, PARAMS_SCHEMA))
    put("event_types", event_types)
    return folder


def seeded_store(spark: SparkSession, root: str, tables_dir: str, **names) -> WidgetStore:
    store = WidgetStore(spark, root)
    return store.seed(**{k: f"{tables_dir}/{v}.parquet" for k, v in names.items()})
