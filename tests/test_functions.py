"""Column functions: calendar buckets, text times, zone shifts and number text."""

import datetime as dt

from pyspark.sql import functions as F

from scorewatch.functions.display import number_text
from scorewatch.functions.time import bucket_of, parse_time, shift_zone


def test_buckets_start_on_monday_and_first_of_month(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 59, 59),), (dt.datetime(2024, 1, 8),)], "t TIMESTAMP_NTZ")
    weeks = [r.w for r in df.select(bucket_of(F.col("t"), "week").alias("w")).collect()]
    months = [r.m for r in df.select(bucket_of(F.col("t"), "month").alias("m")).collect()]
    assert weeks == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    assert months == [dt.date(2024, 1, 1)] * 2


def test_parse_time_reads_text_and_dates(spark):
    df = spark.createDataFrame([("2018-09-15 00:08:16.781",), ("2018-09-15",), ("soon",)], "t string")
    got = [r.p for r in df.select(parse_time(F.col("t")).alias("p")).collect()]
    assert got == [dt.datetime(2018, 9, 15, 0, 8, 16, 781000), dt.datetime(2018, 9, 15), None]


def test_zone_shift_follows_daylight_saving(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 11, 1, 6, 30),), (dt.datetime(2020, 11, 1, 7, 30),)], "t TIMESTAMP_NTZ"
    )
    got = [r.s for r in df.select(shift_zone(F.col("t"), "UTC", "America/Chicago").alias("s")).collect()]
    assert got == [dt.datetime(2020, 11, 1, 1, 30), dt.datetime(2020, 11, 1, 1, 30)]


def test_number_text(spark):
    df = spark.createDataFrame([(0.5,), (25.0,), (0.0,), (None,), (2 / 3,), (1e-12,)], "v double")
    got = [r.t for r in df.select(number_text(F.col("v")).alias("t")).collect()]
    assert got == ["0.5", "25", "", "", "0.6666666667", "0"]
