import datetime as dt

from pyspark.sql import functions as F

from reelstar.functions import columns as C


def test_date_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 0), dt.datetime(2024, 3, 2, 12, 30))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(C.date_of("a").alias("d"), C.month_of("b").alias("m"), C.year_of("b").alias("y"),
                    C.hours_between("a", "b").alias("h"), C.previous_day(F.col("a").cast("date")).alias("p"),
                    C.month_index(F.lit(2024), F.lit(1)).alias("i")).first()
    assert row["d"] == dt.date(2024, 3, 1) and row["m"] == 3 and row["y"] == 2024
    assert row["h"] == 36.5 and row["p"] == "2024-02-29" and row["i"] == 2024 * 12


def test_previous_day_from_text_and_date(spark):
    df = spark.range(1)
    assert df.select(C.previous_day("2024-01-01")).first()[0] == "2023-12-31"
    assert df.select(C.previous_day(dt.date(2024, 6, 15))).first()[0] == "2024-06-14"


def test_percentages(spark):
    df = spark.createDataFrame([(1, 3, 100.0, 80.0), (2, 0, None, 5.0), (0, 4, 7.0, 0.0)],
                               "n long, total long, v double, p double")
    rows = df.select(C.percent_of("n", "total").alias("pct"), C.percent_change("v", "p").alias("chg")).collect()
    assert [r["pct"] for r in rows] == [33.333, None, 0.0]
    assert [r["chg"] for r in rows] == [25.0, None, None]


def test_day_start_is_midnight(spark):
    assert spark.range(1).select(C.day_start("2024-06-15")).first()[0] == dt.datetime(2024, 6, 15)
