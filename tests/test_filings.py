"""HTML table rows, statements, line items, market reports, ratios and
the security master, on hand-built pages and the landed ones."""

import datetime as dt
import re

import pytest

from bourse.operators import filings as FI
from bourse.operators import listings as LI
from bourse.plans import filings as P
from bourse.sources.html_tables import table_rows

PAGE_SCHEMA = ("page_id bigint, kind string, symbol string, year int, period int, "
               "fetched_at timestamp, charset string, body binary")


def test_parser_positions_nesting_and_unclosed_cells():
    html = ("<table><tr><th>a</th><th>b &amp; c</th></tr>"
            "<tr><td> 1 <td>2<table><tr><td>inner</td></tr></table> tail</td></tr></table>"
            "<table><thead><tr><th>h</th></tr></thead><tbody><tr><td colspan=3>x</td></tr></tbody>")
    rows = table_rows(html)
    got = [(r["table_idx"], r["row_idx"], r["is_header"], r["n_cols"], r["cells"]) for r in rows]
    assert got == [(0, 0, True, 2, ["a", "b & c"]), (0, 1, False, 2, ["1", "2 tail"]),
                   (1, 0, False, 1, ["inner"]),
                   (2, 0, True, 1, ["h"]), (2, 1, False, 1, ["x"])]
    assert rows[1]["body_idx"] == 0 and rows[0]["body_idx"] is None
    assert rows[0]["table_width"] == 2 and rows[0]["lead_header"] == 1


def test_landed_pages_match_a_regex_reading(spark, sf001):
    """The landed pages are regular; a regex reading must agree."""
    pages = spark.read.parquet(f"{sf001}/filing_pages.parquet").collect()
    want = set()
    for p in pages:
        html = bytes(p.body).decode("big5" if p.charset == "big5" else "utf-8", errors="replace")
        for t, table in enumerate(re.findall(r"<table.*?</table>", html, re.S)):
            for r, row in enumerate(re.findall(r"<tr>(.*?)</tr>", table, re.S)):
                cells = re.findall(r"<(t[dh])>(.*?)</t[dh]>", row, re.S)
                want.add((p.page_id, t, r, all(c[0] == "th" for c in cells), len(cells),
                          tuple(c[1].strip() for c in cells)))
    got = {(r.page_id, r.table_idx, r.row_idx, r.is_header, r.n_cols, tuple(r.cells))
           for r in P.html_table_rows(spark, sf001).collect()}
    assert got == want


def _table(rows, header=None):
    head = "" if header is None else "<thead><tr>" + "".join(f"<th>{h}</th>" for h in header) + "</tr></thead>"
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<table>{head}<tbody>{body}</tbody></table>"


def _page(*tables):
    return ("<html><body>" + "".join(tables) + "</body></html>").encode("utf-8")


NOTE = _table([["provided by the company"]])


def _company_pages(spark, balance_labels=("權益總額", "資產總額", "負債總額", "股本合計"),
                   income_label="本期淨利（淨損）", eps="5"):
    # Made-up statements for the test, in the documented layout.
    eq, assets, liab, cap = balance_labels
    balance = _page(NOTE, _table([[eq, "600", "", "400", ""], [assets, "1,000", "", "900", ""],
                                  [liab, "400", "", "", ""], [cap, "200", "", "", ""]],
                                 header=["item", "now", "%", "before", "%"]))
    income = _page(NOTE, _table([[income_label, "100", "", "", ""], ["基本每股盈餘", "", "", "", ""],
                                 ["基本每股盈餘", eps, "", "", ""]], header=["item", "now", "%", "b", "%"]))
    dividend = _page(NOTE, _table([["113/06/15", "112年", "4", "1", "0", "0", "0", "2", ""]],
                                  header=list("abcdefghi")))
    holding = _page(NOTE, NOTE, NOTE, NOTE, _table([["董事長", "x", "1", "1", "0"],
                                                    ["全體董監持股合計", "50", "", "", ""]]))
    at = dt.datetime(2024, 5, 1)
    rows = [(1, "BalanceSheet", "A", 2023, 4, at, "utf-8", balance),
            (2, "ProfitAndLose", "A", 2023, 4, at, "utf-8", income),
            (3, "Dividend", "A", 2023, 4, at, "utf-8", dividend),
            (4, "HoldingShare", "A", 2023, 12, at, "utf-8", holding)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def _bars(spark):
    rows = [("A", 1, "2023-01-05", 30.0), ("A", 2, "2023-01-06", 30.0), ("A", 3, "2023-02-01", 60.0),
            ("A", 4, "2023-02-02", 0.0)]
    return spark.createDataFrame(
        [(s, r, d, c, c, c, c, 1) for s, r, d, c in rows],
        "symbol string, rowid bigint, date string, open_price double, high_price double, "
        "low_price double, close_price double, volume bigint")


def test_first_label_wins_over_fallback(spark):
    balance = _page(NOTE, _table([["權益總計", "1", "", "1", ""], ["權益總額", "600", "", "400", ""]]))
    pages = spark.createDataFrame([(1, "BalanceSheet", "A", 2023, 4, dt.datetime(2024, 1, 1),
                                    "utf-8", balance)], PAGE_SCHEMA)
    items = {r.item: float(r.value) for r in FI.statement_items(pages).collect()}
    assert items == {"equity": 500.0}


def test_market_summaries_map_alternative_headers(spark):
    head_a = ["公司代號", "公司名稱", "a", "b", "資產總計", "c", "d", "負債總計", "股本", "e", "權益總計", "每股參考淨值"]
    head_b = ["公司代號", "公司名稱", "a", "b", "資產總額", "c", "d", "負債總額", "股本", "e", "權益總額", "每股參考淨值"]
    row = ["1101", "X", "1", "1", "1,000", "1", "1", "400", "200", "1", "600", "30.00"]
    page = _page(_table([["market", "listed"]]), _table([row], header=head_a), _table([row], header=head_b))
    pages = spark.createDataFrame([(9, "balance_market", None, 2023, 4, dt.datetime(2024, 1, 1),
                                    "utf-8", page)], PAGE_SCHEMA)
    got = FI.balance_summary(pages).collect()
    assert [(r.symbol, float(r.assets), float(r.liabilities), float(r.equity), float(r.capital))
            for r in got] == [("1101", 1000.0, 400.0, 600.0, 200.0)] * 2
    ratio = FI.market_debt_ratios(pages).collect()
    assert len(ratio) == 1 and ratio[0].debt_ratio == pytest.approx(0.4)
    assert ratio[0].book_value_per_share == pytest.approx(30.0)


def test_monthly_revenue_both_header_layouts(spark):
    names = ["公司代號", "公司名稱", "當月營收", "上月營收", "去年當月營收", "p1", "p2", "c1", "c2", "p3"]
    old = _page(_table([["產業別：x"] + [""] * 9, names,
                        ["1101", "A", "1,000", "9", "8", "1", "1", "1", "1", "1"],
                        ["合計", "", "1,000", "", "", "", "", "", "", ""]]),
                _table([names, ["1102", "B", "-", "9", "8", "1", "1", "1", "1", "1"]]))
    two = ("<table><thead><tr>" + "".join("<th>g</th>" for _ in names) + "</tr><tr>"
           + "".join(f"<th>{n}</th>" for n in names) + "</tr></thead><tbody><tr>"
           + "".join(f"<td>{c}</td>" for c in ["1103", "C", "2,000", "9", "8", "1", "1", "1", "1", "1"])
           + "</tr></tbody></table>")
    at = dt.datetime(2024, 1, 1)
    pages = spark.createDataFrame([(1, "revenue_market", None, 2022, 3, at, "utf-8", old),
                                   (2, "revenue_market", None, 2023, 3, at, "utf-8", _page(two))],
                                  PAGE_SCHEMA)
    got = sorted((r.symbol, r.name, r.year, float(r.revenue), r.other["上月營收"])
                 for r in FI.monthly_revenue(pages).collect())
    assert got == [("1101", "A", 2022, 1000.0, "9"), ("1103", "C", 2023, 2000.0, "9")]


def test_landed_jobs_run_on_odd_rows(spark, odd):
    for name in ["statement_items", "company_ratios", "monthly_revenue", "balance_summary",
                 "income_summary", "dividend_listing", "market_debt_ratios", "security_master",
                 "listing_changes", "build_symbol_list", "select_report_tables"]:
        assert getattr(P, name)(spark, odd).count() >= 0


LISTING = ("<table><tr><td>有價證券代號及名稱 </td><td>isin</td><td>d</td><td>m</td><td>i</td>"
           "<td>CFI</td><td>r</td></tr>"
           "<tr><td colspan=7><B> 股票 <B> </td></tr>"
           "<tr><td>1101　台泥 </td><td>TW0001101004</td><td>1962/02/09</td><td>上市</td>"
           "<td>水泥工業</td><td>ESVUFR</td><td></td></tr>"
           "<tr><td colspan=7><B> ETF <B> </td></tr>"
           "<tr><td>0050　元大台灣50</td><td>TW0000050004</td><td>2003/06/30</td><td>上市</td>"
           "<td></td><td>CEOGEU</td><td></td></tr></table>")


def test_listing_jobs(spark):
    # A made-up listing page in the exchange's layout, twice: the older fetch lacks 0050.
    older = LISTING.replace("0050　元大台灣50", "0051　元大中型100")
    rows = [(1, "tse", 0, dt.datetime(2023, 6, 1), older.encode("cp950")),
            (2, "tse", 0, dt.datetime(2024, 4, 1), LISTING.encode("cp950"))]
    pages = spark.createDataFrame(rows, "page_id bigint, market string, page_no int, "
                                        "fetched_at timestamp, body binary")
    shares = [(r.market, r.symbol, r.name) for r in LI.common_shares(pages).collect()]
    assert shares == [("tse", "1101", "台泥 ")]
    master = {r.symbol: r for r in LI.security_master(pages).collect()}
    assert master["1101"].section == "股票" and master["0050"].section == "ETF"
    assert master["1101"].name == "台泥" and master["0050"].industry is None
    assert master["1101"].listed_on == dt.date(1962, 2, 9)
    changes = sorted((r.symbol, r.change) for r in LI.listing_changes(pages).collect())
    assert changes == [("0050", "added"), ("0051", "removed")]


def test_revenue_growth(spark):
    names = ["公司代號", "公司名稱", "當月營收", "上月營收", "去年當月營收", "p1", "p2", "c1", "c2", "p3"]

    def page(revenue):
        two = ("<table><thead><tr>" + "".join("<th>g</th>" for _ in names) + "</tr><tr>"
               + "".join(f"<th>{n}</th>" for n in names) + "</tr></thead><tbody><tr>"
               + "".join(f"<td>{c}</td>" for c in ["1101", "A", revenue] + ["1"] * 7)
               + "</tr></tbody></table>")
        return _page(two)

    at, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, "revenue_market", None, 2022, 12, at, "utf-8", page("100")),
            (2, "revenue_market", None, 2023, 1, at, "utf-8", page("999")),
            (3, "revenue_market", None, 2023, 1, later, "utf-8", page("110")),
            (4, "revenue_market", None, 2023, 12, at, "utf-8", page("150"))]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = {(r.year, r.month): (float(r.revenue), r.mom_change, r.yoy_change)
           for r in FI.revenue_growth(pages).collect()}
    assert got[(2022, 12)] == (100.0, None, None)
    assert got[(2023, 1)][0] == 110.0 and got[(2023, 1)][1] == pytest.approx(0.1)
    assert got[(2023, 12)][1] is None and got[(2023, 12)][2] == pytest.approx(0.5)


def test_symbol_list_csv_bytes(spark, tmp_path):
    import glob
    # Made-up symbols for the test, one name holding a comma.
    symbols = spark.createDataFrame([("tse", "1101", "台泥"), ("tse", "2002", "中鋼,股份 ")],
                                    "market string, symbol string, name string")
    out = str(tmp_path / "list")
    LI.write_symbol_list(symbols.coalesce(1), out)
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{out}/market=tse/*.csv")))
    text = data.decode("utf-8")
    assert set(text.split("\r\n")) - {""} == {"1101,台泥", '2002,"中鋼,股份 "'}
    assert "\r\n" in text and text.replace("\r\n", "").count("\n") == 0


def _listing_rows_by_regex(pages):
    import html as htmllib
    out = []
    for p in pages:
        text = bytes(p.body).decode("cp950", errors="replace")
        for i, row in enumerate(re.findall(r"<tr[^>]*>(.*?)</tr>", text, re.S)):
            cells = [htmllib.unescape(re.sub(r"<[^>]*>", "", c))
                     for c in re.findall(r"<td[^>]*>(.*?)</td>", row, re.S)]
            out.append((p, i, cells))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_listing_jobs_match_a_regex_reading(spark, sf001, scale):
    import os
    folder = os.path.join(os.path.dirname(sf001), scale)
    pages = spark.read.parquet(f"{folder}/listing_pages.parquet").collect()
    newest = {}
    for p in pages:
        newest[p.market] = max(newest.get(p.market, p.fetched_at), p.fetched_at)
    latest = [p for p in pages if p.fetched_at == newest[p.market]]
    want_shares, want_master, section = set(), set(), {}
    for p, i, cells in _listing_rows_by_regex(latest):
        if i == 0:
            continue
        if len(cells) == 1:
            section[p.page_id] = cells[0].strip()
        if len(cells) >= 2 and len(cells) > 5 and cells[5] == "ESVUFR":
            want_shares.add((p.market, cells[0][:4], cells[0][5:]))
        if len(cells) == 7:
            code, _, name = cells[0].partition("　")
            want_master.add((p.market, section.get(p.page_id), code, name.rstrip(), cells[1].strip()))
    got_shares = {tuple(r) for r in P.build_symbol_list(spark, folder).collect()}
    assert got_shares == want_shares
    got_master = {(r.market, r.section, r.symbol, r.name, r.isin)
                  for r in P.security_master(spark, folder).collect()}
    assert got_master == want_master


def test_report_tables_by_width(spark):
    # Made-up tables of several widths under each market-wide kind.
    row = lambda n: [str(i) for i in range(n)]
    page = _page(*(_table([row(n), row(n)]) for n in (5, 6, 10, 11, 12, 20, 21)))
    at = dt.datetime(2024, 1, 1)
    kinds = ["revenue_market", "balance_market", "income_market", "dividend_market", "BalanceSheet"]
    pages = spark.createDataFrame([(i, k, None, 2023, 1, at, "utf-8", page) for i, k in enumerate(kinds)], PAGE_SCHEMA)
    got = sorted(tuple(r) for r in FI.select_report_tables(pages).collect())
    widths = {"revenue_market": [6, 10, 11], "balance_market": [11, 12, 20, 21], "income_market": [11, 12, 20, 21], "dividend_market": [6, 10, 11, 12, 20]}
    order = (5, 6, 10, 11, 12, 20, 21)
    assert got == sorted((kinds.index(k), k, 2023, 1, order.index(n), n, 2) for k, found in widths.items() for n in found)


def test_income_summary_maps_alternative_headers(spark):
    heads = [["公司代號", "公司名稱", *"abcd", "本期淨利（淨損）", "其他綜合損益（淨額）", "本期綜合損益總額", *"ef"],
             ["公司名稱", "公司代號", *"abcd", "本期稅後淨利（淨損）", "本期其他綜合損益（稅後淨額）", "本期綜合損益總額（稅後）", *"ef"]]
    page = _page(_table([["1101", "甲", *"1234", "1,000", "-20", "980", *"56"]], header=heads[0]),
                 _table([["乙", "1102", *"1234", "5", "--", "", *"56"]], header=heads[1]))
    pages = spark.createDataFrame([(9, "income_market", None, 2023, 2, dt.datetime(2024, 1, 1), "utf-8", page)], PAGE_SCHEMA)
    number = lambda x: None if x is None else float(x)
    got = sorted((r.symbol, r.name, r.year, r.season, number(r.net_income), number(r.other_comprehensive), number(r.total_comprehensive))
                 for r in FI.income_summary(pages).collect())
    assert got == [("1101", "甲", 2023, 2, 1000.0, -20.0, 980.0), ("1102", "乙", 2023, 2, 5.0, None, None)]


def test_dividend_listing_stacks_raw_rows(spark):
    first, second = [f"h{i}" for i in range(6)], [f"g{i}" for i in range(7)]
    page = _page(NOTE, _table([["1 - a", *"12345"], ["1 - a", *"12345"]], header=first), _table([["2 - b", *"123456"]], header=second))
    pages = spark.createDataFrame([(4, "dividend_market", None, 2022, 0, dt.datetime(2024, 1, 1), "utf-8", page)], PAGE_SCHEMA)
    got = sorted((r.page_id, r.year, r.table_idx, r.row_idx, r.headers, r.cells) for r in FI.dividend_listing(pages).collect())
    assert got == [(4, 2022, 1, 0, [first], ["1 - a", *"12345"]), (4, 2022, 1, 1, [first], ["1 - a", *"12345"]), (4, 2022, 2, 0, [second], ["2 - b", *"123456"])]


def test_statement_lines_come_from_the_statement_table(spark):
    got = {(r.kind, r.row_idx): (r.page_id, r.symbol, r.year, r.period, r.label, r.cells) for r in FI.statement_lines(_company_pages(spark)).collect()}
    assert len(got) == 4 + 3 + 1 + 2
    assert got["BalanceSheet", 1] == (1, "A", 2023, 4, "資產總額", ["資產總額", "1,000", "", "900", ""])
    assert got["ProfitAndLose", 2][4:] == ("基本每股盈餘", ["基本每股盈餘", "5", "", "", ""])
    assert got["HoldingShare", 1][:5] == (4, "A", 2023, 12, "全體董監持股合計")
    assert got["Dividend", 0][4] == "113/06/15"
