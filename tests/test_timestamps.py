"""Bookmark text, zone-free literals and labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statewright.functions.timestamps import (
    bookmark_text, count_label, elapsed_ms, epoch_micros, lookback_start, ntz, parse_bookmark, time_of_day_label,
)

CASES = [
    ("2025-03-24 06:00:00.0000000", dt.datetime(2025, 3, 24, 6)),
    ("2025-03-24 06:00:00.1234567", dt.datetime(2025, 3, 24, 6, 0, 0, 123456)),
    ("2025-03-24 06:00:00.5", dt.datetime(2025, 3, 24, 6, 0, 0, 500000)),
    ("2025-03-24 06:00:00", dt.datetime(2025, 3, 24, 6)),
    ("1/1/1900", dt.datetime(1900, 1, 1)),
    ("12/31/2024", dt.datetime(2024, 12, 31)),
    ("2/30/2025", None),
    ("2025-13-01 00:00:00", None),
    ("50", None),
    ("", None),
    (None, None),
    ("hold shift batch", None),
    ("2025-03-24T06:00:00", None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_parse_bookmark(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_bookmark(F.col("v"))).collect()[0][0] == expected


def test_bookmark_text_round_trip(spark):
    moment = dt.datetime(2025, 4, 1, 0, 0, 0, 42)
    text = bookmark_text(moment)
    assert text == "2025-04-01 00:00:00.0000420"
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_bookmark(F.col("v"))).collect()[0][0] == moment


def test_literals_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        value = spark.range(1).select(
            ntz("2025-03-09 02:30:00"), epoch_micros(ntz("1970-01-02 00:00:00")), epoch_micros(ntz("2025-03-09 02:30:00.123456")),
            epoch_micros(ntz("1969-12-31 23:59:59.999999")),
            elapsed_ms(ntz("2025-03-09 01:00:00"), ntz("2025-03-09 02:30:00")), time_of_day_label(ntz("2025-03-09 02:30:00")),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert value[0] == dt.datetime(2025, 3, 9, 2, 30) and value[1] == 86_400_000_000
    assert tuple(value)[2:] == (1_741_487_400_123_456, -1, 5_400_000, "02:30:00:000")


def test_lookback_and_labels(spark):
    assert lookback_start(None, "2025-04-01 00:00:00") == dt.datetime(2025, 3, 31)
    assert lookback_start("2025-03-01 00:00:00", "2025-04-01 00:00:00") == dt.datetime(2025, 3, 1)
    row = spark.range(1).select(
        elapsed_ms(ntz("2025-01-01 00:00:00.0009"), ntz("2025-01-01 00:00:01.0001")),
        count_label("Queue depth:", F.lit(42)),
        time_of_day_label(ntz("2025-01-01 13:04:05.678")),
    ).collect()[0]
    assert tuple(row) == (1000, "Queue depth:        42", "13:04:05:678")
