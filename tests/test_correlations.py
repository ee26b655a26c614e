"""Related shares against a plain loop over all pairs."""

import datetime as dt
import random
import statistics

import pytest

from bourse.operators.correlations import related_shares

HISTORY = ("symbol string, rowid bigint, date string, open_price double, high_price double, "
           "low_price double, close_price double, volume bigint")


def _bars():
    """Invented bars: gaps, zero closes, corrected days, a twin, a share that never moves and a short series."""
    pick, rows = random.Random(4), []
    for symbol in ["1101", "1102", "1103", "1104", "1105", "1106", "flat", "late", "none"]:
        for day in range(40):
            if symbol == "late" and day < 33 or pick.random() < 0.15:
                continue
            for _ in range(pick.choice([1, 1, 1, 2])):
                close = 20.0 if symbol == "flat" else pick.choice([0, 18, 19.5, 20, 21, 22.25, 23])
                rows.append((symbol, len(rows), (dt.date(2023, 1, 2) + dt.timedelta(days=day)).isoformat(), *[float(close)] * 4, 5))
    return rows + [("twin", *r[1:]) for r in rows if r[0] == "1103"]


def _want(rows, symbols, top, min_days):
    closes, returns, want = {}, {}, {}
    for r in sorted(rows, key=lambda r: r[1]):
        if r[6] > 0 and r[0] in symbols:
            closes.setdefault(r[0], {})[r[2]] = r[6]
    for symbol, days in closes.items():
        order = sorted(days)
        returns[symbol] = {b: days[b] / days[a] - 1 for a, b in zip(order, order[1:])}
    for a in returns:
        found = []
        for b in returns:
            both = sorted(returns[a].keys() & returns[b].keys())
            x, y = [returns[a][d] for d in both], [returns[b][d] for d in both]
            if a != b and len(both) >= min_days and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(statistics.correlation(x, y), 10), b, len(both)))
        want |= {(a, k + 1, b, n): -c for k, (c, b, n) in enumerate(sorted(found)[:top])}
    return want


@pytest.mark.parametrize("blocks", [1, 3])
def test_related_shares_match_a_loop_over_all_pairs(spark, blocks):
    rows = _bars()
    symbols = {r[0] for r in rows} - {"none"}
    listed = spark.createDataFrame([(s,) for s in [*symbols, "1101", "unknown"]], "symbol string")
    got = related_shares(spark.createDataFrame(rows, HISTORY), listed, top=4, min_days=10, blocks=blocks).collect()
    assert {(r.symbol, r.rank, r.related_symbol, r.days): r.correlation for r in got} == pytest.approx(_want(rows, symbols, 4, 10), abs=1e-9)
    assert {r.symbol for r in got} == symbols - {"flat", "late"}


def test_no_bars_give_no_related_shares(spark):
    assert related_shares(spark.createDataFrame([], HISTORY), spark.createDataFrame([("1101",)], "symbol string")).collect() == []
