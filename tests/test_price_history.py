"""The rebuilt price history against a plain reading of all versions of each bar."""

import datetime as dt
import decimal
import json
import re

import pytest

from bourse.operators.price_history import run_history_rebuild
from bourse.session import work_folder

FIELDS = ["OpeningPrice", "HighestPrice", "LowestPrice", "ClosingPrice"]


def _price(value):
    text = (value or "").strip()
    if not text:
        return decimal.Decimal(0)
    return decimal.Decimal(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def _brute(tables):
    """The winning version of each bar, and how many records are malformed."""
    history, daily, refetched, sessions = ([r.asDict() for r in t.collect()] for t in tables)
    days, best, bad = {str(s["session_date"]) for s in sessions}, {}, 0

    def offer(symbol, date, rank, bar):
        if symbol and bar[3] > 0 and (rank, bar) > best.get((symbol, date), ((-1,),)):
            best[symbol, date] = rank, bar

    for r in history:
        prices = [decimal.Decimal(repr(r[c])).quantize(decimal.Decimal("0.0001")) for c in ("open_price", "high_price", "low_price", "close_price")]
        offer(r["symbol"], r["date"], (0, r["rowid"]), (*prices, r["volume"], "stored"))
    for source, files in (("daily", daily), ("refetched", refetched)):
        for f in files:
            try:
                records = json.loads(f["content"])
            except ValueError:
                continue
            if f["file_name"][:8] != "trading_" or f["file_name"][8:] not in days or not isinstance(records, list):
                continue
            for pos, q in enumerate(records):
                prices, volume = [_price(q.get(n)) for n in FIELDS], (q.get("TradeVolume") or "").strip() or "0"
                if None in prices or not volume.isdigit():
                    bad += 1
                    continue
                offer(q.get("Code"), f["file_name"][8:], (1, f["landed_at"], source == "refetched", f["file_id"], pos), (*prices, int(volume), source))
    return {(s, dt.date.fromisoformat(d), *bar) for (s, d), (_, bar) in best.items()}, bad


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_history_matches_a_plain_reading(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("bar_history", "snapshot_files", "refetched_files", "market_sessions")]
    want, bad = _brute(tables)
    root = work_folder(spark, "test-history")
    got = [tuple(r) for r in run_history_rebuild(spark, *tables, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {row[-1] for row in got} == {"stored", "daily", "refetched"}
    assert spark.read.parquet(f"{root}/rejected_quotes").count() == bad > 0
