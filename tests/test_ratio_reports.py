"""Quarterly ratios, missing filings and comparisons built on them."""

import datetime as dt
import statistics

import pytest

from bourse.operators import filings as FI
from bourse.plans import bars as B
from bourse.plans import filings as P

NAMES = ("roe", "payout_ratio", "dividend_yield", "pe_ratio", "debt_ratio", "holding_ratio", "book_value_per_share")


@pytest.fixture(scope="module")
def seasons(spark, sf001):
    return P.season_ratios(spark, sf001).collect()


def test_fourth_quarters_equal_the_yearly_ratios(spark, sf001, seasons):
    yearly = {(r.symbol, r.year): r for r in P.company_ratios(spark, sf001).collect()}
    last = [r for r in seasons if r.season == 4 and r.year < 2024]
    assert len(last) > 3 and {r.season for r in seasons} == {1, 2, 3, 4}
    for r in last:
        for name in NAMES:
            want = yearly[r.symbol, r.year][name]
            assert r[name] == (want if want is None else pytest.approx(want, rel=1e-9)), (r.symbol, r.year, name)


def test_quarters_read_their_own_pages_and_months(spark, sf001, seasons):
    pages = spark.read.parquet(f"{sf001}/filing_pages.parquet")
    values = {(i.symbol, i.kind, i.year, i.period, i.item): float(i.value) for i in FI.statement_items(pages).collect() if i.value is not None}
    days = {}
    for b in sorted(spark.read.parquet(f"{sf001}/bar_history.parquet").collect(), key=lambda b: b.rowid):
        days[b.symbol, b.date] = b.close_price
    filed = {(p.symbol, p.year, p.period) for p in pages.select("symbol", "year", "period", "kind").collect() if p.kind in ("BalanceSheet", "ProfitAndLose")}
    assert {(r.symbol, r.year, r.season) for r in seasons} == filed
    for r in seasons:
        item = lambda kind, name, period=r.season: values.get((r.symbol, kind, r.year, period, name))
        until = f"{r.year}-{3 * r.season:02d}-31"
        closes = [c for (s, d), c in days.items() if s == r.symbol and f"{r.year}-01" <= d <= until and c]
        price = sum(closes) / len(closes) if closes else None
        ratio = lambda a, b: None if a is None or not b else pytest.approx(a / b, rel=1e-9)
        assert r.pe_ratio == ratio(price, item("ProfitAndLose", "eps"))
        assert r.roe == ratio(item("ProfitAndLose", "net_income"), item("BalanceSheet", "equity"))
        assert r.holding_ratio == ratio(item("HoldingShare", "holdings", 3 * r.season), item("BalanceSheet", "shares"))


def test_missing_filings_match_set_difference(spark, sf001):
    landed = {(p.symbol, p.kind, p.year, p.period) for p in spark.read.parquet(f"{sf001}/filing_pages.parquet").drop("body").collect()
              if p.symbol is not None and p.kind in FI.COMPANY_KINDS}
    companies = {r.symbol for r in P.build_symbol_list(spark, sf001).collect()}
    want = {(s, *f, f[1] - 1911, f"{f[2]:02d}" if f[0] == "HoldingShare" else str(f[2]))
            for s in companies for f in {x[1:] for x in landed} if (s, *f) not in landed}
    got = [tuple(r) for r in P.missing_filings(spark, sf001).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_missing_filings_without_pages_or_companies(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/filing_pages.parquet")
    some = spark.createDataFrame([("1",), ("1",)], "symbol string")
    assert FI.missing_filings(pages.limit(0), some).collect() == []
    assert FI.missing_filings(pages, some.limit(0)).collect() == []


def test_ratio_performance_matches_a_plain_loop(spark, sf001, seasons):
    series = {}
    for b in B.read_bars(spark, sf001).collect():
        series.setdefault(b.symbol, {})[b.bar_index] = (b.date, float(b.close))
    groups = {}
    for r in seasons:
        due = {1: dt.date(r.year, 5, 15), 2: dt.date(r.year, 8, 14), 3: dt.date(r.year, 11, 14), 4: dt.date(r.year + 1, 3, 31)}[r.season]
        bars = [series.get(r.symbol, {})[i] for i in range(len(series.get(r.symbol, {})))]
        first = next((i for i, (d, _) in enumerate(bars) if d > due), None)
        if first is None or first + 60 >= len(bars) or not bars[first][1] or not bars[first + 60][1]:
            continue
        for name in NAMES:
            if r[name] is not None:
                groups.setdefault((r.year, r.season, name), []).append((r[name], r.symbol, bars[first + 60][1] / bars[first][1] - 1))
    want = {}
    for key, rows in groups.items():
        for i, (value, _, gain) in enumerate(sorted(rows)):
            want.setdefault((*key, 5 * i // len(rows) + 1), []).append((value, gain))
    got = {(r.year, r.season, r.ratio, r.bucket): r for r in P.ratio_performance(spark, sf001).collect()}
    assert set(got) == set(want) and want
    for key, rows in want.items():
        assert got[key].companies == len(rows)
        assert (got[key].mean_ratio, got[key].mean_return) == pytest.approx((statistics.fmean(v for v, _ in rows), statistics.fmean(g for _, g in rows)), rel=1e-9)
