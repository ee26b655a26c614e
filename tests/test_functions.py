"""Scalar column helpers."""

import datetime as dt

from pyspark.sql import functions as F

from bourse.functions import columns as C


def test_years_periods_and_numbers(spark):
    df = spark.createDataFrame([(2024, 3, " 1,234.5 ", "12", "1e3"), (113, 11, "-", " 7 ", "-2.50")],
                               "y int, p int, amount string, digits string, price string")
    rows = df.select(C.roc_year("y").alias("roc"), C.gregorian_year("y").alias("greg"),
                     C.period_key("p").alias("key"), C.to_amount("amount").alias("amount"),
                     C.is_digits("digits").alias("digits"),
                     C.is_decimal_text("price").alias("price")).collect()
    assert [(r.roc, r.greg, r.key) for r in rows] == [(113, 2024, "03"), (113, 2024, "11")]
    assert float(rows[0].amount) == 1234.5 and rows[1].amount is None
    assert [r.digits for r in rows] == [True, True]
    assert [r.price for r in rows] == [False, True]


def test_dates_from_names_and_http_headers(spark):
    df = spark.createDataFrame([("trading_2024-02-29", "Mon, 01 Apr 2024 08:30:51 GMT"),
                                ("trading_2024-02-30", "01 Apr 2024"),
                                ("trading_latest", None)], "name string, header string")
    rows = df.select(C.iso_date_from_name("name", "trading_").alias("d"),
                     C.http_date("header").alias("h")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 2, 29), None, None]
    assert [r.h for r in rows] == [dt.date(2024, 4, 1), None, None]


def test_weekdays_start_on_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 8)], "d date")
    assert [r.w for r in df.select(C.is_weekday("d").alias("w")).collect()] == \
        [True] * 5 + [False] * 2


def test_reporting_months_and_season(spark):
    as_of = F.lit(dt.date(2024, 5, 16))
    df = spark.createDataFrame([(2023,), (2024,), (2025,)], "year int")
    months = C.reporting_months("year", as_of)
    rows = df.select(months.alias("m"), C.reporting_season(months, "year", as_of).alias("s")).collect()
    assert [(r.m, r.s) for r in rows] == [(12, 4), (4, 1), (None, None)]
