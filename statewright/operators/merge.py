"""Match derived state against stored state and decide each widget's action.

Parquet has no row-level ``MERGE``, so a merge is a full outer join on the key that
labels each row, followed by a write of the rows that survive into a new snapshot.

Actions, for one widget:

=========  ===========================================================
insert     derived with a live arrival, not stored
update     stored and derived with a live arrival (only when a value differs,
           null-safely, unless the merge is unconditional)
unchanged  stored and derived with a live arrival, all four values equal
delete     stored, derived from valid events, but no live arrival
keep       stored and absent from the source (not picked, or no valid events)
=========  ===========================================================

A derived widget without a live arrival that is not stored gives no row.  Each row
takes all its values from one side, chosen by the action, so a departure that was
cancelled since the last load really becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statewright.spec import WIDGETS, EventLogSpec

ACTIONS = ("insert", "update", "unchanged", "delete", "keep")
AFFECTING = ("insert", "update", "delete")


def classify(
    target: DataFrame,
    source: DataFrame,
    changed_only: bool = True,
    spec: EventLogSpec = WIDGETS,
) -> DataFrame:
    """Label every stored or derived widget with its merge action.

    ``target`` is the stored state; ``source`` the derived state of the picked widgets,
    one row per widget (NULL arrival for widgets with valid events and no live arrival).
    Returns the state columns, holding derived values for insert, update and unchanged
    and stored values for delete and keep, plus ``action``.
    """
    key, values = spec.entity, spec.state_values
    stored = target.selectExpr(key, *[f"{c} AS _t_{c}" for c in values], "true AS _stored")
    derived = source.selectExpr(key, *[f"{c} AS _s_{c}" for c in values], "true AS _derived")
    changed = " OR ".join(f"NOT (_s_{c} <=> _t_{c})" for c in values) if changed_only else "true"
    action = f"""CASE
        WHEN _stored IS NULL AND _s_{spec.arrival} IS NOT NULL THEN 'insert'
        WHEN _stored IS NULL THEN NULL
        WHEN _derived IS NULL THEN 'keep'
        WHEN _s_{spec.arrival} IS NULL THEN 'delete'
        WHEN {changed} THEN 'update'
        ELSE 'unchanged' END AS action"""
    labelled = stored.join(derived, key, "full_outer").selectExpr("*", action).where("action IS NOT NULL")
    from_source = "action IN ('insert', 'update', 'unchanged')"
    return labelled.selectExpr(key, *[f"IF({from_source}, _s_{c}, _t_{c}) AS {c}" for c in values], "action")


def new_state(rows: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """The stored state after a merge: every labelled row except deletes."""
    return rows.where(F.col("action") != F.lit("delete")).select(*spec.state_columns)


def all_keep(target: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """Merge rows for a merge that picked nothing: every stored row kept."""
    return target.select(*spec.state_columns, F.lit("keep").alias("action"))


def count_columns() -> list[Column]:
    """Aggregates counting each action, for ``DataFrame.observe`` or ``agg``."""
    return [F.expr(f"count_if(action = '{a}')").alias(a) for a in ACTIONS]


def counts_table(rows: DataFrame) -> DataFrame:
    """Six rows (action, row_count): one per action, zeros included, and ``affected``,
    the sum of inserts, updates and deletes.  One aggregation pass."""
    totals = rows.agg(*count_columns())
    affected = sum((F.col(a) for a in AFFECTING[1:]), F.col(AFFECTING[0]))
    entries = [F.struct(F.lit(a).alias("action"), F.col(a).alias("row_count")) for a in ACTIONS]
    entries.append(F.struct(F.lit("affected").alias("action"), affected.alias("row_count")))
    return totals.select(F.explode(F.array(*entries)).alias("_e")).select(
        "_e.action", F.col("_e.row_count").cast("bigint").alias("row_count")
    )


def affected(counts: dict[str, int]) -> int:
    """Rows affected: inserts plus updates plus deletes."""
    return sum(int(counts.get(a, 0) or 0) for a in AFFECTING)
