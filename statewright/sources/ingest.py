"""Loading raw event feeds into the log: validate, set bad rows aside, collapse repeats."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statewright.sources.store import SnapshotTable
from statewright.spec import WIDGETS, EventLogSpec


@dataclass(frozen=True)
class Validated:
    valid: DataFrame
    invalid: DataFrame


def validate(raw: DataFrame, event_types: DataFrame, spec: EventLogSpec = WIDGETS) -> Validated:
    """Split raw rows into valid ones (trip and time present, type in the lookup) and
    the rest, which keep all their columns for inspection."""
    present = F.col(spec.trip).isNotNull() & F.col(spec.event_time).isNotNull()
    lookup = event_types.select(F.col(spec.event_type).alias("_known")).distinct()
    flagged = raw.join(lookup, F.col(spec.event_type) == F.col("_known"), "left")
    ok = present & F.col("_known").isNotNull()
    return Validated(flagged.where(ok).drop("_known"), flagged.where(~ok).drop("_known"))


def collapse(valid: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """One row per log entry (equal key columns), recorded at its earliest arrival."""
    return valid.groupBy(*spec.log_key).agg(F.min(spec.recorded).alias(spec.recorded))


def bulk_load(
    raw: DataFrame,
    event_types: DataFrame,
    log: SnapshotTable,
    quarantine: SnapshotTable | None = None,
    spec: EventLogSpec = WIDGETS,
) -> DataFrame:
    """Replace the log's contents with the valid entries of ``raw``; invalid rows go to
    ``quarantine`` when given.  Returns the log as written."""
    checked = validate(raw, event_types, spec)
    if quarantine is not None:
        quarantine.append(checked.invalid)
    log.write(collapse(checked.valid, spec))
    return log.read()


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """CSV lines (a text column ``value``, header lines included) as typed columns, with the
    full text in ``line`` and, where a field is missing or of another type, in ``malformed``."""
    header = ",".join(schema.names)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema) + ", malformed string"
    options = {"columnNameOfCorruptRecord": "malformed", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    parsed = lines.where(F.col("value") != header).select(F.col("value").alias("line"), F.from_csv("value", fields, options).alias("event"))
    return parsed.select("line", "event.*")


def bulk_load_lines(
    lines: DataFrame, schema: StructType, event_types: DataFrame, log: SnapshotTable, rejected: SnapshotTable, spec: EventLogSpec = WIDGETS
) -> DataFrame:
    """Replace the log's contents with the valid entries of CSV ``lines``; the full text of
    every other line goes to ``rejected`` (one column, line).  Returns the log as written."""
    parsed = parse_lines(lines, schema)
    checked = validate(parsed.where("malformed IS NULL"), event_types, spec)
    rejected.append(checked.invalid.select("line").unionByName(parsed.where("malformed IS NOT NULL").select("line")))
    log.write(collapse(checked.valid, spec))
    return log.read()


def new_entries(batch: DataFrame, event_types: DataFrame, existing: DataFrame, spec: EventLogSpec = WIDGETS) -> Validated:
    """Entries of ``batch`` that ``existing`` lacks (valid), and the batch's bad rows.

    Equal entries have equal times, so only the existing rows between the batch's first and last
    event are compared.  The bounds reach the Parquet scan."""
    checked = validate(batch, event_types, spec)
    time = F.col(spec.event_time)
    # As text, which holds times that Python's datetime cannot.
    first, last = batch.agg(F.min(time).cast("string"), F.max(time).cast("string")).first()
    near = existing.where(time.between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
    fresh = collapse(checked.valid, spec).join(near.select(*spec.log_key), spec.log_key, "left_anti")
    return Validated(fresh, checked.invalid)


def append_batch(
    batch: DataFrame,
    event_types: DataFrame,
    log: SnapshotTable,
    quarantine: SnapshotTable | None = None,
    token: str | None = None,
    spec: EventLogSpec = WIDGETS,
) -> DataFrame:
    """Validate ``batch`` and append the entries the log lacks as a new part, without
    rewriting existing parts.  Only the part of the log that can hold the batch's
    widgets is read to find entries it already has.  Returns the appended entries."""
    found = new_entries(batch, event_types, log.covering(batch), spec)
    if quarantine is not None and not (token and quarantine.has_token(token)):
        quarantine.append(found.invalid, token=token)
    version = log.append(found.valid, token=token)
    return log.read_commit(version)
