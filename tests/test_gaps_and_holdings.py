"""Quote gaps, holding changes and response loads against plain Python readings of the landed tables."""

import datetime as dt
import decimal
import email.utils
import json
import re

from bourse.plans import filings
from bourse.sources.documents import decode_bytes


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def array(text):
    try:
        found = json.loads(text or "")
    except ValueError:
        return None
    return found if isinstance(found, list) else None


def rows_of(html, number):
    """Cell texts of one table, as the landed pages write them."""
    part = re.findall(r"(?s)<table.*?</table>", html)[number]
    return [[re.sub("<[^>]*>", "", c).strip() for c in re.findall(r"(?s)<t[dh][^>]*>(.*?)</t[dh]>", r)] for r in re.findall(r"(?s)<tr.*?</tr>", part)]


def test_quote_gaps(spark, sf0001):
    arrived = set()
    for r in table(spark, sf0001, "snapshot_files") + table(spark, sf0001, "refetched_files"):
        if re.fullmatch(r"trading_\d{4}-\d\d-\d\d", r.file_name):
            arrived |= {(q.get("Code"), r.file_name[8:]) for q in array(r.content) or [] if isinstance(q, dict)}
    pages = table(spark, sf0001, "listing_pages")
    sessions = table(spark, sf0001, "market_sessions")
    want = set()
    for p in pages:
        if p.fetched_at == max(x.fetched_at for x in pages if x.market == p.market):
            for c in rows_of(decode_bytes(p.body, "cp950")[0], 0):
                if len(c) > 5 and c[5] == "ESVUFR":
                    listed = c[2].replace("/", "-")
                    want |= {(p.market, c[0][:4], s.session_date) for s in sessions if s.market == p.market
                             and str(s.session_date) >= listed and (c[0][:4], str(s.session_date)) not in arrived}
    got = [tuple(r) for r in filings.quote_gaps(spark, sf0001).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


def test_director_holding_changes(spark, sf0001):
    latest = {}
    for p in table(spark, sf0001, "filing_pages"):
        if p.kind == "HoldingShare":
            key = p.symbol, p.year, p.period
            if key not in latest or (p.fetched_at, p.page_id) > (latest[key].fetched_at, latest[key].page_id):
                latest[key] = p
    held = {}
    for key, p in latest.items():
        cells = [c for c in rows_of(decode_bytes(p.body, p.charset)[0], 4) if c and c[0] == "全體董監持股合計"]
        if cells and re.fullmatch(r"-?[\d,]+(\.\d+)?", cells[0][1]):
            held[key] = decimal.Decimal(cells[0][1].replace(",", ""))
    got = {(r.symbol, r.year, r.month): r for r in filings.director_holding_changes(spark, sf0001).collect()}
    assert {k: r.shares_held for k, r in got.items()} == held and held
    for (symbol, year, month), r in got.items():
        before = held.get((symbol, year, month - 1) if month > 1 else (symbol, year - 1, 12))
        assert r.previous_held == before
        assert r.change == (None if before is None else r.shares_held - before)
        assert r.reduced == (None if before is None else r.shares_held < before)
        assert r.change_rate == (float(r.change) / float(before) if before else None)
