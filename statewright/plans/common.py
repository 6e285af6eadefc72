"""Helpers shared by the jobs: reading a tables folder and opening a store beside it."""

from __future__ import annotations

from pyspark.sql import SparkSession

from statewright.session import new_workspace
from statewright.sources.store import WidgetStore
from statewright.sources.tables import TableFolder


def tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


def open_store(spark: SparkSession, tables_dir: str, label: str) -> WidgetStore:
    """A new store under the checkpoint folder, seeded with the folder's tables.

    The inputs are never written: each table starts from its input file as a base
    snapshot, and every change goes to new folders in the store.
    """
    folder = tables(spark, tables_dir)
    bases = {
        "state": folder.location("widget_state"),
        "queue": folder.location("refresh_queue"),
        "params": folder.location("load_params"),
        "log": folder.location("widget_events"),
    }
    return WidgetStore(spark, new_workspace(spark, label), bases)
