"""Bar history and trend-screen jobs against their reference SQL, plus
hand-sized screen cases."""

import datetime as dt
import math
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from bourse.operators import signals as S
from bourse.operators.bars import typed_bars
from bourse.plans import bars as P

SQL_CHECKED = ["read_bars", "dedupe_stored_bars", "read_watch_lists", "watch_list_bars",
               "moving_averages", "candle_series", "screen_backfill", "screen_pass_counts",
               "trend_screen", "screen_chart_series", "screen_signals", "screen_performance"]


def _series(spark, closes):
    start = dt.date(2020, 1, 1)
    rows = [("T", i + 1, (start + dt.timedelta(days=i)).isoformat(), float(c), float(c), float(c),
             float(c), 100) for i, c in enumerate(closes)]
    return spark.createDataFrame(
        rows, "symbol string, rowid bigint, date string, open_price double, high_price double, "
              "low_price double, close_price double, volume bigint")


CASES = [
    ("dip and recovery", [100] * 40 + [110] * 20 + [95] * 5 + [130] * 2, True, 109.0, 103.7302, 0.1548),
    ("jump against latest long average", [100] * 66 + [163], True, 112.6, 101.0, 0.0187),
    ("still below", [100] * 40 + [110] * 20 + [95] * 5, False, 95.0, 102.7778, 0.1623),
    ("no recent dip", list(range(1, 71)), False, 68.0, 39.0, 1.0),
    ("falling history", [200] * 30 + [100] * 58 + [90] * 4 + [200], False, 112.0, 100.9524, -1.4575),
    ("flat", [100] * 70, False, 100.0, 100.0, 0.0),
    ("exactly 63 bars", [100] * 62 + [163], True, 112.6, 101.0, 0.0214),
    ("62 bars", [100] * 61 + [163], False, 112.6, None, 0.0221),
    ("4 bars", [100] * 4, False, None, None, None),
]


@pytest.mark.parametrize("label,closes,passes,ma5,ma63,slope", CASES, ids=[c[0] for c in CASES])
def test_screen_cases(spark, label, closes, passes, ma5, ma63, slope):
    bars = typed_bars(_series(spark, closes))
    symbols = spark.createDataFrame([("T",)], "symbol string")
    row = S.trend_screen_bars(bars, symbols).collect()[0]
    assert row.passes is passes
    assert row.n_bars == len(closes)
    for got, want in ((row.ma_short, ma5), (row.ma_long, ma63), (row.slope, slope)):
        if want is None:
            assert got is None
        else:
            assert got == pytest.approx(want, abs=1e-4)


def test_screen_does_not_depend_on_partitioning(spark, sf001):
    a = P.screen_backfill(spark, sf001)
    hist = spark.read.parquet(f"{sf001}/bar_history.parquet").repartition(13, "rowid")
    b = S.screen_backfill(hist)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_screen_plan_has_one_shuffle_and_no_python(spark, sf001):
    plan = P.screen_backfill(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_volume_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.symbol: r for r in P.approx_volume_quantiles(spark, sf001).collect()}
    hist = spark.read.parquet(f"{sf001}/bar_history.parquet").select("symbol", "volume").collect()
    by_symbol = {}
    for r in hist:
        by_symbol.setdefault(r.symbol, []).append(r.volume)
    assert set(got) == set(by_symbol)
    for symbol, vols in by_symbol.items():
        vols.sort()
        n = len(vols)
        assert got[symbol].bars == n
        for q, value in ((0.5, got[symbol].p50_volume), (0.9, got[symbol].p90_volume)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vols) if v == value]
            assert ranks, f"{value} is not a volume of {symbol}"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def _python_screen(closes):
    """The screen rule written directly over a list of closes."""
    c = [Fraction(x) for x in closes]
    ma5 = [sum(c[i - 4:i + 1]) / 5 if i >= 4 else None for i in range(len(c))]
    ma63 = [sum(c[i - 62:i + 1]) / 63 if i >= 62 else None for i in range(len(c))]
    ys = [v for v in ma5 if v is not None]
    m = len(ys)
    slope = None
    if m >= 2:
        xbar = Fraction(m - 1, 2)
        ybar = sum(ys) / m
        slope = sum((i - xbar) * (y - ybar) for i, y in enumerate(ys)) / sum((i - xbar) ** 2 for i in range(m))
    last5 = [v for v in ma5[-5:] if v is not None]
    long_t = ma63[-1]
    dipped = long_t is not None and any(v < long_t for v in last5)
    passes = (ma5[-1] is not None and long_t is not None and ma5[-1] > long_t
              and slope is not None and slope > 0 and dipped)
    return passes, slope, dipped


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from([99.5, 100, 100.25, 101, 103, 120]), min_size=1, max_size=90))
def test_screen_matches_a_direct_reading(spark, closes):
    bars = typed_bars(_series(spark, closes))
    symbols = spark.createDataFrame([("T",)], "symbol string")
    row = S.trend_screen_bars(bars, symbols).collect()[0]
    passes, slope, dipped = _python_screen(closes)
    assert row.passes is passes
    assert row.dipped is dipped
    if slope is None:
        assert row.slope is None
    else:
        assert row.slope == pytest.approx(float(slope), abs=1e-9)


def test_chart_series_of_passing_symbols(spark):
    passing = [100] * 40 + [110] * 20 + [95] * 5 + [130] * 2
    failing = [100] * 70
    rows = []
    for symbol, closes in (("P", passing), ("F", failing)):
        for i, c in enumerate(closes):
            day = (dt.date(2020, 1, 1) + dt.timedelta(days=i)).isoformat()
            rows.append((symbol, i + 1, day, float(c), float(c), float(c), float(c), 100))
    hist = spark.createDataFrame(rows, "symbol string, rowid bigint, date string, open_price double, "
                                       "high_price double, low_price double, close_price double, "
                                       "volume bigint")
    # A made-up watch list for the test.
    lists = spark.createDataFrame([(1, "l", dt.datetime(2024, 1, 1), "P,x\r\nF,y")],
                                  "list_id bigint, list_name string, written_at timestamp, content string")
    got = S.screen_chart_series(hist, lists, 1)
    assert {r.symbol for r in got.select("symbol").distinct().collect()} == {"P"}
    want = S.candle_series(hist).where("symbol = 'P'")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    # The bars are shuffled once for the semi-join and every window; the
    # other exchange on symbol de-duplicates the watch list.
    assert plan.count("Exchange hashpartitioning(symbol") == 2


def test_screen_signals_mark_where_passing_starts(spark, sf001):
    signals = P.screen_signals(spark, sf001).select("symbol", "bar_index")
    flags = {(r.symbol, r.bar_index): r.passes for r in P.screen_backfill(spark, sf001).collect()}
    want = {(s, i) for (s, i), ok in flags.items() if ok and not flags.get((s, i - 1), False)}
    assert {(r.symbol, r.bar_index) for r in signals.collect()} == want
    plan = P.screen_signals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_returns_after_entries_by_hand(spark):
    # Passes at bar 66, its last but six; zero closes have no return.
    closes = [100] * 66 + [163, 170, 0, 160, 150, 326, 0]
    got = {r.horizon: r for r in S.screen_performance(_series(spark, closes), horizons=(1, 5, 6, 80)).collect()}
    assert set(got) == {1, 5, 6}
    assert (got[1].entries, got[1].mean_return, got[1].win_rate) == (1, pytest.approx(170 / 163 - 1), 1.0)
    assert (got[5].entries, got[5].mean_return) == (1, pytest.approx(1.0))
    assert (got[6].entries, got[6].mean_return, got[6].win_rate) == (0, None, None)
    gains = [b / a - 1 for a, b in zip(closes, closes[5:]) if a and b]
    assert got[5].all_bars_return == pytest.approx(sum(gains) / len(gains))


def test_performance_shuffles_the_history_once(spark, sf001):
    plan = P.screen_performance(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(symbol") == 1
