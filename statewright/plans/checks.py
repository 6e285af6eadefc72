"""Data-quality jobs: key, reference and NULL checks, and audits of the stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.functions.predicates import differs, is_valid_event
from statewright.operators import checks, derive
from statewright.plans.common import tables
from statewright.spec import WIDGETS as S

REQUIRED_STATE = [S.entity, S.last_trip, S.last_event, S.arrival]


def check_event_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log key values on more than one row, with how many of them differ at all."""
    log = tables(spark, tables_dir).events
    return checks.duplicate_keys(log, S.log_key, count_distinct_rows=True)


def check_event_type_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event type ids in the log that the lookup does not know."""
    folder = tables(spark, tables_dir)
    return checks.unknown_references(folder.events, folder.event_types, S.event_type, S.entity)


def check_event_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the log's required columns, repeats included."""
    return checks.null_counts(tables(spark, tables_dir).events, S.log_key)


def check_state_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widgets stored more than once."""
    return checks.duplicate_keys(tables(spark, tables_dir).state, [S.entity])


def check_state_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the stored state's required columns."""
    return checks.null_counts(tables(spark, tables_dir).state, REQUIRED_STATE)


def check_live_state_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of the derived state, ties kept, would break the stored table's
    required columns if loaded without filtering."""
    live = derive.widget_state(tables(spark, tables_dir).events, ties="all")
    return checks.null_counts(live, REQUIRED_STATE)


def reconcile(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Every widget where stored and derived state disagree, with the ``issue`` and the
    names of the ``differing`` columns (in stored order, empty unless ``differs``)."""
    values = S.state_values
    s = stored.select(S.entity, *[F.col(c).alias(f"_t_{c}") for c in values], F.lit(True).alias("_stored"))
    d = derived.select(S.entity, *[F.col(c).alias(f"_s_{c}") for c in values], F.lit(True).alias("_derived"))
    joined = s.join(d, S.entity, "full_outer")
    has_arrival = F.col(f"_s_{S.arrival}").isNotNull()
    names = F.array_compact(
        F.array(*[F.when(differs(F.col(f"_s_{c}"), F.col(f"_t_{c}")), F.lit(c)) for c in values])
    )
    issue = (
        F.when(F.col("_stored").isNull() & has_arrival, F.lit("missing"))
        .when(F.col("_stored").isNull(), F.lit(None).cast("string"))
        .when(F.col("_derived").isNull(), F.lit("no_events"))
        .when(~has_arrival, F.lit("no_arrival"))
        .when(F.size(names) > 0, F.lit("differs"))
    )
    labelled = joined.select(S.entity, issue.alias("issue"), names.alias("_names"))
    return labelled.where(F.col("issue").isNotNull()).select(
        S.entity,
        "issue",
        F.when(F.col("issue") == "differs", F.col("_names"))
        .otherwise(F.array().cast("array<string>"))
        .alias("differing"),
    )


def reconcile_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the stored state against the state derived from the whole log."""
    folder = tables(spark, tables_dir)
    return reconcile(folder.state, derive.widget_state(folder.events))


def orphan_state_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose widget has no row at all in the log; merges never remove them."""
    folder = tables(spark, tables_dir)
    present = folder.events.select(S.entity).distinct()
    return folder.state.join(present, S.entity, "left_anti")


def queue_stale_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued widgets without any valid event, and whether the log holds any row for them."""
    folder = tables(spark, tables_dir)
    queued = folder.queue.select(S.entity)
    seen = (
        folder.events.join(queued, S.entity, "left_semi")
        .groupBy(S.entity)
        .agg(F.max(is_valid_event().cast("int")).alias("_valid"))
    )
    return (
        queued.join(seen, S.entity, "left")
        .where(F.coalesce(F.col("_valid"), F.lit(0)) == 0)
        .select(S.entity, F.col("_valid").isNotNull().alias("has_any_row"))
    )
