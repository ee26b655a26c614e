"""Dividend-adjusted prices and recoveries against plain loops over the same rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bourse.operators import dividends as D
from bourse.plans import bars as P

HISTORY = ("symbol string, rowid bigint, date string, open_price double, high_price double, "
           "low_price double, close_price double, volume bigint")
DAY = dt.date(2023, 1, 2)


def _bar(symbol, rowid, day, close):
    return (symbol, rowid, (DAY + dt.timedelta(days=day)).isoformat(), close + 1.0, close + 2.0, close / 2, float(close), rowid * 10)


def _made_up(seed=1):
    """Invented bars, some repeated or zero, and dividends between, before and after them."""
    pick = random.Random(seed)
    bars, dividends = [], []
    for symbol in "ABCD":
        for rowid in range(1, 60):
            bars.append(_bar(symbol, rowid, pick.randrange(60), pick.choice([0, 40, 41.5, 50, 55, 60])))
        for day in pick.sample(range(-5, 70), 12):
            dividends.append((symbol, DAY + dt.timedelta(days=day), pick.choice([-1.0, 0.0, 2.5, 3.75, 45.0, 90.0])))
    return bars + [_bar("E", 1, 3, 10)], dividends + [("F", DAY, 1.0)]


def _price_before(bars, symbol, ex_date):
    before = [(b[2], b[1], b[6]) for b in bars if b[0] == symbol and b[2] < ex_date.isoformat() and b[6] > 0]
    return max(before)[2] if before else None


def test_adjusted_prices_match_a_plain_loop(spark):
    bars, dividends = _made_up()
    want = {}
    for symbol, rowid, date, *prices, volume in bars:
        scale = 1.0
        for s, ex_date, cash in dividends:
            p = _price_before(bars, s, ex_date)
            listed = any(b[0] == s and b[2] >= ex_date.isoformat() for b in bars)
            if s == symbol and date < ex_date.isoformat() and p and listed and 0 <= cash < p:
                scale *= (p - cash) / p
        want[symbol, rowid] = (dt.date.fromisoformat(date), *[x * scale for x in prices], volume)
    got = D.dividend_adjusted_bars(spark.createDataFrame(bars, HISTORY), spark.createDataFrame(dividends, "symbol string, ex_date date, cash double"))
    rows = {(r.symbol, r.rowid): tuple(r)[2:] for r in got.collect()}
    assert set(rows) == set(want)
    for key, row in rows.items():
        assert row[0] == want[key][0] and row[5] == want[key][5]
        assert row[1:5] == pytest.approx(want[key][1:5], rel=1e-12)


def test_recoveries_match_a_plain_loop(spark):
    bars, dividends = _made_up(2)
    want = set()
    for symbol, ex_date, cash in dividends:
        daily = {}
        for b in sorted(bars, key=lambda b: b[1]):
            if b[0] == symbol and b[6] > 0:
                daily[b[2]] = b[6]
        before = [d for d in sorted(daily) if d < ex_date.isoformat()]
        after = [d for d in sorted(daily) if d >= ex_date.isoformat()]
        if cash > 0 and before and after:
            price = daily[before[-1]]
            back = next((i for i, d in enumerate(after) if daily[d] >= price), None)
            want.add((symbol, ex_date, cash, price, round(cash / price, 9), back if back is None else dt.date.fromisoformat(after[back]), back if back is None else back + 1))
    got = D.dividend_recovery(spark.createDataFrame(bars, HISTORY), spark.createDataFrame(dividends, "symbol string, ex_date date, cash double").withColumn("cash", F.col("cash").cast("decimal(24,4)")))
    assert {(r.symbol, r.ex_date, float(r.cash), float(r.price_before), round(r.dividend_yield, 9), r.recovered_on, r.days) for r in got.collect()} == want
    assert len({w[6] for w in want}) > 3


def _listing(spark, rows, head=(D.SHARE, "x", *D.CASH_PARTS, D.EX_DATE)):
    """A dividend listing page, made up for the test."""
    table = "<table><tr>" + "".join(f"<th>{h}</th>" for h in head) + "</tr>" + "".join(
        "<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows) + "</table>"
    return table.encode()


def test_dividends_are_read_by_header(spark):
    first = _listing(spark, [("1234 - 甲 - 乙", "", "1,000.5", "0.25", "-", "112/07/15"), ("0050 - 丙", "", "1", "", "", "112/02/30"), ("0051", "", "2", "", "", "")])
    again = _listing(spark, [(
        "112/07/15", "0.5", "0", "2", "", "1234 - 甲"), ("99/1/5", "0", "0", "3", "", "7 - 丁")], head=(D.EX_DATE, D.CASH_PARTS[1], D.CASH_PARTS[2], D.CASH_PARTS[0], "x", D.SHARE))
    pages = spark.createDataFrame(
        [(1, "dividend_market", None, 2023, 0, dt.datetime(2023, 8, 1), "utf-8", first), (2, "dividend_market", None, 2023, 0, dt.datetime(2023, 7, 1), "utf-8", again)],
        "page_id bigint, kind string, symbol string, year int, period int, fetched_at timestamp, charset string, body binary")
    assert {(r.symbol, r.ex_date.isoformat(), float(r.cash)) for r in D.cash_dividends(pages).collect()} == {("1234", "2023-07-15", 1000.75), ("7", "2010-01-05", 3.0)}


def test_jobs_over_landed_tables(spark, sf001):
    history = spark.read.parquet(f"{sf001}/bar_history.parquet")
    adjusted = P.dividend_adjusted_bars(spark, sf001)
    assert adjusted.count() == history.count()
    lower = adjusted.join(history, ["symbol", "rowid"]).where("close_price > 0 and close < close_price")
    assert lower.where("close < close_price * 0.5").count() == 0 < lower.count()
    plan = adjusted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas") == 1
    assert P.dividend_recovery(spark, sf001).where("days = 0 or price_before <= 0").count() == 0
