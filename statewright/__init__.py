"""statewright: current state from a cancellable event log, kept up to date on Spark.

Entities (widgets) arrive on numbered trips and leave again; either event can later be
voided by a cancellation on the same trip.  The library derives each widget's latest
state from that log with DataFrame operations, and maintains a stored copy of it by full
reloads, change-detecting merges, bookmarked refreshes, a queue of changed keys and a
Structured Streaming refresh.

Subpackages:

* ``sources``   - declared schemas, readers, bulk loads and the snapshot store.
* ``functions`` - column expressions: validity, null-safe change tests, timestamp text.
* ``operators`` - DataFrame to DataFrame building blocks: derivation, merges, checks.
* ``plans``     - whole jobs that read a folder of tables and run one task end to end.
* ``streaming`` - Structured Streaming jobs over arriving event files.
"""

from statewright.spec import EventLogSpec, WIDGETS

__all__ = ["EventLogSpec", "WIDGETS"]
