"""Column predicates shared by the derivation, the merges and the checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statewright.spec import WIDGETS, EventLogSpec


def is_valid_event(spec: EventLogSpec = WIDGETS, known_types: list[int] | None = None) -> Column:
    """True for a row the derivation may use: trip and time present, type known.

    ``known_types`` defaults to the four type codes of ``spec``.  Written as a plain
    conjunction so Catalyst pushes every term into the Parquet scan.
    """
    types = list(known_types) if known_types is not None else list(spec.type_codes)
    return (
        F.col(spec.trip).isNotNull()
        & F.col(spec.event_time).isNotNull()
        & F.col(spec.event_type).isin(types)
    )


def valid_events(log: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """Rows of the log with a trip, a time and one of the four event types."""
    return log.where(is_valid_event(spec))


def of_type(code: int, spec: EventLogSpec = WIDGETS) -> Column:
    return F.col(spec.event_type) == F.lit(code)


def after(column: str | Column, bound: Column, inclusive: bool = False) -> Column:
    """``column > bound``, or ``>=`` when inclusive."""
    col = F.col(column) if isinstance(column, str) else column
    return col >= bound if inclusive else col > bound


def in_range(column: str, start: Column, end: Column) -> Column:
    """Half-open range ``start <= column < end``; NULL never matches."""
    return (F.col(column) >= start) & (F.col(column) < end)


def differs(left: Column, right: Column) -> Column:
    """Null-safe inequality: NULL to a value is a change, NULL to NULL is not."""
    return ~left.eqNullSafe(right)


def any_differs(pairs: list[tuple[Column, Column]]) -> Column:
    """True when any pair differs, null-safely."""
    return reduce(lambda acc, pair: acc | differs(*pair), pairs[1:], differs(*pairs[0]))
