"""Names of the columns and type codes an event log uses.

Every operator takes an ``EventLogSpec`` so that it works on any log of the same shape;
``WIDGETS`` is the layout of the widget tables and the default everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class EventLogSpec:
    """Column names of an event log and of the state derived from it."""

    entity: str = "widget_id"
    event_type: str = "event_type_id"
    trip: str = "trip_id"
    event_time: str = "event_date"
    recorded: str = "recorded_at"

    # Event type codes: arrival, arrival cancelled, departure, departure cancelled.
    arrive: int = 1
    cancel_arrive: int = 2
    leave: int = 3
    cancel_leave: int = 4

    # Columns of the derived and stored state.
    last_trip: str = "last_trip_id"
    last_event: str = "last_event_date"
    arrival: str = "arrival_date"
    departure: str = "departure_date"

    @property
    def type_codes(self) -> tuple[int, int, int, int]:
        return (self.arrive, self.cancel_arrive, self.leave, self.cancel_leave)

    @property
    def log_key(self) -> list[str]:
        """Columns that identify one log entry; ``recorded`` is not part of it."""
        return [self.entity, self.event_type, self.trip, self.event_time]

    @property
    def log_columns(self) -> list[str]:
        return self.log_key + [self.recorded]

    @property
    def state_values(self) -> list[str]:
        """The four stored columns besides the key, in their stored order."""
        return [self.last_trip, self.last_event, self.arrival, self.departure]

    @property
    def state_columns(self) -> list[str]:
        return [self.entity] + self.state_values


WIDGETS = EventLogSpec()
