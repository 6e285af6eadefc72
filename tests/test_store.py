"""Snapshot tables: versions, appends, seeding and replay tokens."""

from pyspark.sql import types as T

from statewright.sources.store import SnapshotTable

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def rows(df):
    """Rows in a fixed order; ``repr`` also orders rows holding NULLs."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_versions_and_appends(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t", SCHEMA)
    assert table.version() == -1 and table.read().count() == 0
    v0 = table.write(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    v1 = table.append(spark.createDataFrame([(3, "c")], SCHEMA), token="batch=0")
    v2 = table.write(spark.createDataFrame([(9, "z")], SCHEMA))
    assert (v0, v1, v2) == (0, 1, 2)
    assert rows(table.read(v1)) == [(1, "a"), (2, "b"), (3, "c")]
    assert rows(table.read()) == [(9, "z")]
    assert rows(table.read_commit(v1)) == [(3, "c")]
    assert table.has_token("batch=0") and not table.has_token("batch=1")


def test_reopened_table_sees_commits(spark, scratch):
    first = SnapshotTable(spark, f"{scratch}/t", SCHEMA)
    first.write(spark.createDataFrame([(1, "a")], SCHEMA))
    assert rows(SnapshotTable(spark, f"{scratch}/t", SCHEMA).read()) == [(1, "a")]


def test_seed_points_at_existing_files(spark, scratch):
    spark.createDataFrame([(5, "e")], SCHEMA).write.parquet(f"{scratch}/existing")
    table = SnapshotTable(spark, f"{scratch}/t", SCHEMA)
    table.seed(f"{scratch}/existing")
    assert rows(table.read()) == [(5, "e")]
    table.write(table.read().where("k > 100"))
    assert table.read().count() == 0
    assert rows(spark.read.parquet(f"{scratch}/existing")) == [(5, "e")]


def test_uncommitted_folder_is_not_read(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t", SCHEMA)
    table.write(spark.createDataFrame([(1, "a")], SCHEMA))
    # A write that failed before its commit leaves a folder nobody reads.
    spark.createDataFrame([(2, "b")], SCHEMA).write.parquet(f"{scratch}/t/snapshot-leftover")
    assert rows(table.read()) == [(1, "a")]


def _events(spark, widgets, trip=1):
    from helpers import minute
    from statewright.sources.tables import EVENT_SCHEMA

    made = [(w, 1, trip, minute(w), minute(w)) for w in widgets]
    return spark.createDataFrame(made + [(None, 1, trip, minute(0), minute(0))], EVENT_SCHEMA)


def test_bucketed_log_reads_only_the_buckets_of_picked_widgets(spark, scratch):
    from pyspark.sql import functions as F

    from statewright.functions.buckets import BUCKET, bucket_of
    from statewright.sources.store import BucketedLog

    log = BucketedLog(spark, f"{scratch}/log", buckets=8)
    log.write(_events(spark, range(1, 41)))
    log.append(_events(spark, range(30, 61), trip=2))
    log.append(_events(spark, [5, 7], trip=3))
    everything = rows(log.read())
    assert len(everything) == 40 + 31 + 2 + 3

    keys = spark.createDataFrame([(5,), (33,)], "widget_id long")
    picked = log.covering(keys)
    wanted = {5, 33}
    assert [r for r in everything if r[0] in wanted] == [r for r in rows(picked) if r[0] in wanted]
    buckets = {r[0] for r in spark.range(1, 61).select(bucket_of(F.col("id"), 8)).collect()}
    assert len(log.bucket_ids(keys)) <= 2 < len(buckets)
    assert picked.count() < len(everything)

    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and BUCKET in plan

    version = log.compact()
    assert rows(log.read()) == everything
    assert log.locations() == [c.location for c in log.commits() if c.version == version]


def test_bucketed_log_reads_a_seeded_folder_whole(spark, scratch):
    from statewright.sources.store import BucketedLog

    _events(spark, range(1, 11)).write.parquet(f"{scratch}/existing")
    log = BucketedLog(spark, f"{scratch}/log", base=f"{scratch}/existing", buckets=4)
    log.append(_events(spark, [3, 50], trip=2))
    keys = spark.createDataFrame([(3,)], "widget_id long")
    covered = rows(log.covering(keys))
    assert [r for r in covered if r[0] == 3] == [r for r in rows(log.read()) if r[0] == 3]
    assert len([r for r in covered if r[2] == 1]) == 11


def test_base_is_recorded_with_the_first_write(spark, scratch):
    schema = T.StructType([T.StructField("x", T.LongType())])
    spark.range(3).toDF("x").write.parquet(f"{scratch}/base")
    table = SnapshotTable(spark, f"{scratch}/table", schema, base=f"{scratch}/base")
    table.append(spark.range(5, 6).toDF("x"))
    table.append(spark.range(6, 7).toDF("x"))
    for base in (None, f"{scratch}/base"):
        again = SnapshotTable(spark, f"{scratch}/table", schema, base=base)
        assert sorted(r.x for r in again.read().collect()) == [0, 1, 2, 5, 6]
