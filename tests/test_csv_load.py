"""Loading the event log from CSV lines, made up for the test with some deliberately bad."""

from pyspark.sql.types import StructType

from statewright.sources.ingest import bulk_load_lines
from statewright.sources.store import SnapshotTable
from statewright.sources.tables import EVENT_SCHEMA

TIME = "2025-02-01 10:00:00.000000"
GOOD = [f"1,1,7,{TIME},2025-02-01 12:00:00.000000", f"1,1,7,{TIME},2025-02-01 11:00:00.000005", f"2,1,7,{TIME},{TIME}"]
BAD = ["3,9", f"x,1,7,{TIME},{TIME}", f"4,1,,{TIME},{TIME}", f"5,1,7,,{TIME}", f"6,9,7,{TIME},{TIME}"]


def test_bad_lines_are_set_aside_whole(spark, tmp_path):
    lines = spark.createDataFrame([(x,) for x in [",".join(EVENT_SCHEMA.names), *GOOD, *BAD]], "value string")
    types = spark.createDataFrame([(1,)], "event_type_id smallint")
    log = SnapshotTable(spark, f"{tmp_path}/log", EVENT_SCHEMA)
    rejected = SnapshotTable(spark, f"{tmp_path}/rejected", StructType().add("line", "string"))
    rows = bulk_load_lines(lines, EVENT_SCHEMA, types, log, rejected).collect()
    assert sorted((r.widget_id, str(r.recorded_at)) for r in rows) == [(1, "2025-02-01 11:00:00.000005"), (2, "2025-02-01 10:00:00")]
    assert sorted(r.line for r in rejected.read().collect()) == sorted(BAD)
