"""Cheap estimates that help choose a refresh strategy before running one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statewright.functions.predicates import valid_events
from statewright.functions.timestamps import TimeLike, ntz
from statewright.operators import derive
from statewright.plans.checks import reconcile
from statewright.plans.common import tables
from statewright.plans.refresh import picked_log
from statewright.session import new_workspace
from statewright.spec import WIDGETS as S

# HyperLogLog++ relative standard deviation; 1% keeps a 5% bound about five deviations away.
DIRTY_COUNT_RSD = 0.01

# Drift estimate: aim for a relative standard error of 3%, so that 10% is over three standard
# errors, first on the assumption that this fraction of rows has drifted.
DRIFT_TARGET_RSE = 0.03
DRIFT_EXPECTED = 0.1


def approx_dirty_widget_count(
    spark: SparkSession, tables_dir: str, since: TimeLike = "2025-03-24 06:00:00"
) -> DataFrame:
    """Estimated number of distinct widgets with a valid event after ``since``.

    HyperLogLog sketches are merged across partitions, so no shuffle of widget ids is
    needed, and repeated rows hash to the same register and cannot inflate the count."""
    log = tables(spark, tables_dir).events
    events = log.where(
        F.col(S.trip).isNotNull()
        & F.col(S.event_time).isNotNull()
        & F.col(S.event_type).isin(list(S.type_codes))
        & (F.col(S.event_time) > ntz(since))
    )
    return events.agg(
        F.approx_count_distinct(S.entity, DIRTY_COUNT_RSD).cast("double").alias("widgets")
    )


def _disagreeing(stored_sample: DataFrame, log: DataFrame) -> DataFrame:
    """Sampled stored rows that disagree with the state derived from the log."""
    derived = derive.widget_state(picked_log(log, stored_sample))
    issues = reconcile(stored_sample, derived)
    return issues.where(F.col("issue").isin("no_events", "no_arrival", "differs"))


def sample_fraction(drift: float, total: int, rse: float = DRIFT_TARGET_RSE) -> float:
    """The share of ``total`` rows to sample so that the estimate of ``drift`` has the given
    relative standard error.  A sample that is a large part of its table errs less, so this
    stays below one for any table."""
    unlimited = (1 - drift) / (drift * rse**2)
    return unlimited / (unlimited + total)


def estimate_state_drift(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Estimated fraction of stored rows that disagree with the log, from a sample.

    A first Bernoulli sample, sized for the expected drift, gives a rough fraction; if that
    is so low that the sample misses the target error, a larger one replaces it.  Only sampled widgets are recomputed: their
    keys are semi-joined into the log before aggregating."""
    folder = tables(spark, tables_dir)
    stored, log = folder.state, folder.events
    total = stored.count()
    if total == 0:
        return spark.createDataFrame([(0.0, 0)], "drift_fraction double, sampled_rows bigint")

    def measure(fraction: float, round_seed: int) -> tuple[int, int]:
        sample = stored.sample(fraction=fraction, seed=round_seed)
        marked = sample.join(
            _disagreeing(sample, log).select(S.entity).withColumn("_bad", F.lit(1)), S.entity, "left"
        )
        row = marked.agg(F.count("*").alias("n"), F.count("_bad").alias("bad")).collect()[0]
        return int(row.n), int(row.bad)

    fraction = sample_fraction(DRIFT_EXPECTED, total)
    n, bad = measure(fraction, seed)
    if n and bad < n:
        needed = sample_fraction(max(bad, 1) / n if n > 1 else DRIFT_EXPECTED, total)
        if needed > 1.1 * fraction:
            n, bad = measure(needed, seed + 1)
    estimate = bad / n if n else 0.0
    return spark.createDataFrame([(float(estimate), n)], "drift_fraction double, sampled_rows bigint")



# A sketch of 2^14 registers errs by about 0.8%, so 5% is over six standard errors away.
SKETCH_BITS = 14


def daily_widget_sketches(log: DataFrame) -> DataFrame:
    """One row per event day: a HyperLogLog sketch of the widgets with a valid event on it."""
    day = F.col(S.event_time).cast("date").alias("event_day")
    return valid_events(log).groupBy(day).agg(F.hll_sketch_agg(S.entity, SKETCH_BITS).alias("widgets"))


def refresh_sizes(sketches: DataFrame) -> DataFrame:
    """For every day, about how many widgets have an event on it or later, from the daily
    sketches alone.  The window holds one small row per calendar day."""
    onwards = Window.orderBy(F.desc("event_day")).rowsBetween(Window.unboundedPreceding, 0)
    merged = sketches.select(F.col("event_day").alias("start_day"), F.hll_union_agg("widgets").over(onwards).alias("widgets"))
    return merged.select("start_day", F.hll_sketch_estimate("widgets").cast("double").alias("widgets"))


def refresh_size_by_start_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many widgets a refresh from each day on would recompute, within 5%.  The daily
    sketches are written once; a new day only adds its own."""
    path = f"{new_workspace(spark, 'widget-sketches')}/daily"
    daily_widget_sketches(tables(spark, tables_dir).events).write.parquet(path)
    return refresh_sizes(spark.read.parquet(path))
