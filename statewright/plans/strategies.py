"""Compare the refresh strategies on real tables, to choose one for a schedule."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.functions.timestamps import TimeLike, ntz
from statewright.operators import derive
from statewright.operators.control import bookmark_value
from statewright.plans import refresh
from statewright.plans.checks import reconcile
from statewright.plans.common import open_store, tables
from statewright.plans.maintenance import DEFAULT_NOW
from statewright.session import new_workspace
from statewright.spec import WIDGETS as S

logger = logging.getLogger(__name__)


def compare_refresh_strategies(spark: SparkSession, tables_dir: str, now: TimeLike = DEFAULT_NOW) -> DataFrame:
    """Run five refreshes, each from the stored state as given, and report one row each:

    * ``recomputed``: widgets with valid events that it derives again;
    * ``affected``: rows that it writes (full reload) or inserts, updates and deletes;
    * ``wrong_after``: widgets whose stored state still disagrees with the log.

    Each run's time goes to the log, as it differs from run to run.  The state derived from
    the whole log is written once and serves all the audits."""
    folder = tables(spark, tables_dir)
    path = f"{new_workspace(spark, 'compare-refreshes')}/derived_state"
    derive.widget_state(folder.events).write.parquet(path)
    derived = spark.read.parquet(path)
    since = bookmark_value(folder.params)

    everything = derived.count()
    newer = derived.where(F.col(S.last_event) > ntz(since)).count() if since else 0
    queued = derived.join(folder.queue, S.entity, "left_semi").count()
    runs = [
        ("refresh_full", everything, lambda store: refresh.refresh_full(store)[1]),
        ("merge_unconditional", everything, lambda store: refresh.merge_picked(store, changed_only=False).affected),
        ("merge_changed", everything, lambda store: refresh.merge_picked(store).affected),
        ("refresh_checkpointed", newer, lambda store: refresh.refresh_checkpointed(store, now).affected),
        ("merge_queued", queued, lambda store: refresh.merge_picked(store, store.queue.read()).affected),
    ]
    report = []
    for name, recomputed, run in runs:
        store = open_store(spark, tables_dir, name)
        started = time.monotonic()
        affected = run(store)
        logger.info("%s took %.1f s", name, time.monotonic() - started)
        report.append((name, recomputed, affected, reconcile(store.state.read(), derived).count()))
    return spark.createDataFrame(report, "strategy string, recomputed long, affected long, wrong_after long")
