"""Response reuse, result images and price look-ups on small rows made up for these tests."""

import datetime

from pyspark.sql import functions as F
from tessera.operators.returns import latest_closes, total_returns


def _at(day):
    return datetime.datetime(2024, 1, day)


def _bars(spark, closes):
    rows = spark.createDataFrame([("S", d, float(c)) for d, c in closes], "symbol string, d int, close double")
    return rows.select("symbol", F.timestamp_seconds(F.lit(1704067200) + (F.col("d") - 1) * 86400).alias("bar_start"), "close")


def test_latest_close_on_or_before_a_day(spark):
    asked = spark.createDataFrame([("S", datetime.date(2024, 1, d)) for d in (1, 2, 4, 9)] + [("T", None), (None, None)],
                                  "symbol string, day date")
    got = {r.day.day: r.close for r in latest_closes(_bars(spark, [(2, 20), (5, 50)]), asked).collect()}
    assert got == {1: None, 2: 20.0, 4: 20.0, 9: 50.0}


def test_dividends_lower_earlier_closes(spark):
    paid = spark.createDataFrame(
        [("S", datetime.date(2024, 1, d), x) for d, x in ((1, 5.0), (3, 10.0), (3, 50.0), (3, 100.0), (5, -1.0), (9, 5.0))],
        "symbol string, ex_date date, dividend double")
    got = total_returns(_bars(spark, [(1, 100), (4, 60), (6, 80)]), paid).orderBy("bar_start").collect()
    assert [r.adjusted_close for r in got] == [50.0, 60.0, 80.0]
    assert [r.growth for r in got] == [1.0, 1.2, 1.6]
