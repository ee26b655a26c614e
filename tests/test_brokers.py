"""Broker reports against a brute-force Python reading of the same rules."""

import csv
import datetime as dt
import decimal
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bourse.operators import brokers as BR
from bourse.operators.broker_store import read_broker_trades, read_rejected_reports, run_broker_load
from bourse.plans import brokers as P
from bourse.session import work_folder
from bourse.sources.broker_reports import report_headers, report_trades

SPAN = re.compile(r'<span[^>]*id="Label_Date"[^>]*>([^<]*)</span>')


def _date(page):
    m = SPAN.search(page)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1).strip(), "%Y/%m/%d").date()
    except ValueError:
        return None


def _number(text, whole):
    try:
        if whole:
            return int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", text or "") else None
        return decimal.Decimal(text.strip()).quantize(decimal.Decimal("0.000001"))
    except (decimal.InvalidOperation, AttributeError, ValueError):
        return None


def brute_force(rows):
    """Per report: (date, lines, trades) with the documented rules."""
    out = {}
    for r in rows:
        text = bytes(r.payload).decode("big5hkscs", errors="replace")
        lines = []
        for i, line in enumerate(re.split(r"\r?\n", text)):
            if i >= 3 and line != "":
                lines.append((i, next(csv.reader([line]))))
        trades = []
        for i, f in lines:
            for half, first in ((0, 1), (1, 7)):
                broker = f[first] if len(f) > first else None
                if not broker:
                    continue
                get = (lambda k: f[k] if len(f) > k else None)
                trades.append((i, half, broker[4:], _number(get(first + 1), False),
                               _number(get(first + 2), True), _number(get(first + 3), True)))
        out[r.report_id] = (r.symbol, r.landed_at, _date(r.date_page), lines, trades)
    return out


def brute_verdicts(parsed):
    reasons, winners = {}, {}
    for rid, (sym, landed, day, _, trades) in sorted(parsed.items(), key=lambda kv: (kv[1][1], kv[0])):
        if day is None:
            reasons[rid] = "no_date"
        elif any(t[3] is None or t[4] is None or t[5] is None for t in trades):
            reasons[rid] = "bad_number"
        elif not trades:
            reasons[rid] = "no_data"
        elif (sym, day) in winners:
            reasons[rid] = "already_loaded"
        else:
            winners[(sym, day)] = rid
    return reasons, set(winners.values())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001):
    import os
    path = os.path.join(os.path.dirname(sf001), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def reports(spark, folder):
    return spark.read.parquet(f"{folder}/broker_reports.parquet")


@pytest.fixture(scope="module")
def expected(reports):
    parsed = brute_force(reports.collect())
    reasons, loaded = brute_verdicts(parsed)
    trades = [(parsed[rid][0], parsed[rid][2], t[2], t[3], t[4], t[5], rid)
              for rid in loaded for t in parsed[rid][4]]
    return parsed, reasons, trades


def test_report_dates(spark, folder, expected):
    got = {r.report_id: r.trade_date for r in P.broker_report_dates(spark, folder).collect()}
    assert got == {rid: v[2] for rid, v in expected[0].items()}


def test_read_broker_lines(spark, folder, expected):
    got = sorted((r.report_id, r.line_no, tuple(r.fields))
                 for r in P.read_broker_lines(spark, folder).collect())
    want = sorted((rid, i, tuple(f)) for rid, v in expected[0].items() for i, f in v[3])
    assert got == want


def test_unfold_broker_rows(spark, folder, expected):
    got = sorted(tuple(r) for r in P.unfold_broker_rows(spark, folder).collect())
    want = sorted((rid,) + t for rid, v in expected[0].items() for t in v[4])
    assert got == want


def test_quarantine(spark, folder, expected):
    got = {r.report_id: r.reason for r in P.quarantine_broker_reports(spark, folder).collect()}
    assert got == expected[1]
    assert set(got.values()) == set(BR.REASONS)


def test_load_writes_the_expected_trades_and_reruns_add_nothing(spark, reports, expected):
    root = work_folder(spark, "test-broker-store")
    got = sorted(tuple(r) for r in run_broker_load(spark, reports, root).collect())
    assert got == sorted(expected[2])
    assert run_broker_load(spark, reports, root).count() == 0
    assert read_broker_trades(spark, root).count() == len(expected[2])
    rejected = read_rejected_reports(spark, root)
    assert {(r.report_id, r.reason) for r in rejected.collect()} == set(expected[1].items())
    assert rejected.count() == len(expected[1])


def test_daily_totals_ladder_vwap_top(spark, folder, expected):
    trades = expected[2]
    totals = defaultdict(lambda: [0, 0, 0])
    ladder = defaultdict(lambda: [0, 0, set()])
    vw = defaultdict(lambda: [0, decimal.Decimal(0)])
    for sym, day, broker, price, buy, sell, _ in trades:
        t = totals[(sym, day, broker)]
        t[0] += buy; t[1] += sell; t[2] += 1
        lad = ladder[(sym, day, price)]
        lad[0] += buy; lad[1] += sell; lad[2].add(broker)
        v = vw[(sym, day)]
        v[0] += buy + sell; v[1] += price * (buy + sell)
    got = {(r.symbol, r.trade_date, r.broker): [r.buy_shares, r.sell_shares, r.trades, r.net_shares]
           for r in P.broker_daily_totals(spark, folder).collect()}
    assert got == {k: [a, b, c, a - b] for k, (a, b, c) in totals.items()}
    got = {(r.symbol, r.trade_date, r.price): (r.buy_shares, r.sell_shares, r.brokers)
           for r in P.broker_price_ladder(spark, folder).collect()}
    assert got == {k: (a, b, len(c)) for k, (a, b, c) in ladder.items()}
    for r in P.broker_vwap(spark, folder).collect():
        shares, value = vw[(r.symbol, r.trade_date)]
        assert r.shares == shares
        assert (r.vwap is None) if shares == 0 else r.vwap == pytest.approx(float(value / shares), rel=1e-12)
    by_day = defaultdict(list)
    for (sym, day, broker), (a, b, _) in totals.items():
        if a - b > 0:
            by_day[(sym, day)].append((-(a - b), broker))
    want = {(sym, day, i + 1): (broker, -neg) for (sym, day), v in by_day.items()
            for i, (neg, broker) in enumerate(sorted(v)[:10])}
    got = {(r.symbol, r.trade_date, r.rank): (r.broker, r.net_shares)
           for r in P.top_net_buyers(spark, folder).collect()}
    assert got == want


def test_active_brokers_within_five_percent(spark, folder, expected):
    brokers, symbols = defaultdict(set), defaultdict(set)
    for sym, day, broker, *_ in expected[2]:
        brokers[day].add(broker)
        symbols[day].add(sym)
    got = {r.trade_date: r for r in P.approx_active_brokers(spark, folder).collect()}
    assert set(got) == set(brokers)
    for day, names in brokers.items():
        assert abs(got[day].brokers_estimate - len(names)) <= 0.05 * len(names)
        assert got[day].symbols == len(symbols[day])


# Made-up reports for the test: a clean one, a repeat landed later, one with
# a quoted thousands number, one without a date span and one with no trades.
PAGE = '<html><span id="Label_Date">{}</span></html>'
HEAD = "title\r\nsymbol line\r\nheadings\r\n"


def _payload(body):
    return (HEAD + body).encode("big5hkscs")


def test_hand_sized_report_rules(spark):
    rows = [
        (1, "A", dt.datetime(2024, 1, 2, 10), PAGE.format("2024/01/02"),
         _payload("1,1020甲券商,10.50,1000,0,,2,1021乙券商,10.55,0,2000\r\n\r\n3,1020甲券商,10.50,1000,0,,,,,,")),
        (2, "A", dt.datetime(2024, 1, 2, 11), PAGE.format("2024/01/02"),
         _payload("1,1020甲券商,10.50,5,0,,,,,,")),
        (3, "B", dt.datetime(2024, 1, 2, 9), PAGE.format("2024/01/02"),
         _payload('1,1020甲券商,10.50,"1,000",0,,,,,,')),
        (4, "C", dt.datetime(2024, 1, 2, 9), "<html></html>", _payload("1,1020甲券商,1,1,0,,,,,,")),
        (5, "D", dt.datetime(2024, 1, 2, 9), PAGE.format("2024/01/02"), b"None"),
    ]
    reports = spark.createDataFrame(
        rows, "report_id bigint, symbol string, landed_at timestamp, date_page string, payload binary")
    trades_df = report_trades(reports)
    verdicts = BR.report_verdicts(report_headers(reports), trades_df)
    reasons = {r.report_id: r.reason for r in verdicts.collect()}
    assert reasons == {1: None, 2: "already_loaded", 3: "bad_number", 4: "no_date", 5: "no_data"}
    trades = sorted((r.broker, float(r.price), r.buy, r.sell)
                    for r in BR.loaded_trades(trades_df, verdicts).collect())
    assert trades == sorted([("甲券商", 10.5, 1000, 0), ("甲券商", 10.5, 1000, 0), ("乙券商", 10.55, 0, 2000)])


def test_decode_documents_counts_bad_sequences(spark, sf0001):
    from bourse.plans.documents import decode_documents
    got = decode_documents(spark, sf0001)
    one = got.where("source = 'listing'").orderBy("doc_id").first()
    raw = spark.read.parquet(f"{sf0001}/listing_pages.parquet").orderBy("page_id").first()
    assert one.text == bytes(raw.body).decode("cp950", errors="replace")
    from bourse.sources.documents import decode_bytes
    text, bad = decode_bytes("價".encode("big5") + b"\xff\xfe" + b"ok", "big5")
    assert text.endswith("ok") and bad >= 1 and text.count("�") == bad


def test_verdicts_do_not_depend_on_partitioning(spark, reports):
    def verdicts(df):
        return BR.report_verdicts(report_headers(df), report_trades(df)).select("report_id", "reason")
    a = verdicts(reports)
    b = verdicts(reports.repartition(11, "landed_at"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trades_of_an_uncommitted_load_are_ignored_and_reloaded(spark, sf0001):
    from bourse.operators.broker_store import write_trades
    reports = spark.read.parquet(f"{sf0001}/broker_reports.parquet")
    root = work_folder(spark, "test-broker-crash")
    trades = report_trades(reports)
    verdicts = BR.report_verdicts(report_headers(reports), trades)
    # A load that wrote its trades and failed before committing its index.
    write_trades(BR.loaded_trades(trades, verdicts), root, "failed-load")
    assert read_broker_trades(spark, root).count() == 0
    added = run_broker_load(spark, reports, root).count()
    assert added == BR.loaded_trades(trades, verdicts).count()
    assert read_broker_trades(spark, root).count() == added


def test_broker_concentration(spark, folder, expected):
    per = defaultdict(lambda: defaultdict(int))
    for sym, day, broker, price, buy, sell, _ in expected[2]:
        per[(sym, day)][broker] += buy + sell
    got = {(r.symbol, r.trade_date): r for r in P.broker_concentration(spark, folder).collect()}
    assert set(got) == set(per)
    for key, brokers in per.items():
        total = sum(brokers.values())
        top = sum(v for _, v in sorted(brokers.items(), key=lambda kv: (-kv[1], kv[0]))[:5])
        assert got[key].shares == total and got[key].brokers == len(brokers)
        assert (got[key].top_share is None) if total == 0 else got[key].top_share == pytest.approx(top / total)


def test_report_dates_match_reference_sql(spark, sf001):
    from bourse import reference_sql
    from compare import assert_same_rows
    assert_same_rows(P.broker_report_dates(spark, sf001), sf001,
                     reference_sql.text("broker_report_dates"))


def test_decoding_matches_python_for_every_payload(spark, sf001):
    from bourse.plans.documents import decode_documents
    got = {(r.source, r.doc_id): (r.text, r.bad_sequences)
           for r in decode_documents(spark, sf001).collect()}
    codecs = {"filing": None, "listing": "cp950", "broker": "big5hkscs"}
    tables = {"filing": ("filing_pages", "page_id", "body"),
              "listing": ("listing_pages", "page_id", "body"),
              "broker": ("broker_reports", "report_id", "payload")}
    for source, (table, key, body) in tables.items():
        for r in spark.read.parquet(f"{sf001}/{table}.parquet").collect():
            codec = codecs[source] or (r.charset if r.charset != "utf-8" else "utf-8")
            text = bytes(r[body]).decode(codec, errors="replace")
            assert got[(source, r[key])] == (text, text.count("�"))


def test_report_date_forms(spark):
    from bourse.sources.broker_reports import report_date
    # Made-up date pages for the test.
    pages = {'<span id="Label_Date">2024/4/1</span>': "2024-04-01", "<div class=x id='Label_Date'> 2024/04/01\n</div>": "2024-04-01",
             '<td id=Label_Date><b>2024</b>/04/<i>01</i></td>': "2024-04-01", '<span id="Label_Date">2024/02/30</span>': None,
             '<span data-id="Label_Date">2024/04/01</span>': None, '<span id="Label_Dates">2024/04/01</span>': None, "<p>2024/04/01</p>": None}
    rows = spark.createDataFrame([(p,) for p in pages], "page string").select("page", report_date(F.col("page")).cast("string")).collect()
    assert {r[0]: r[1] for r in rows} == pages


def test_gains_of_balanced_trades_add_up_to_nothing(spark):
    from bourse.operators.broker_positions import broker_gains
    rows = [("A", "x", 10.25, 300, 0), ("A", "y", 10.25, 0, 300), ("A", "x", 12.5, 0, 100), ("A", "z", 12.5, 100, 0), ("B", "x", 1.0, 5, 5)]
    trades = spark.createDataFrame(rows, "symbol string, broker string, price double, buy long, sell long").withColumn("price", F.col("price").cast("decimal(18,6)"))
    closes = spark.createDataFrame([("A", 11.0)], "symbol string, last_close double").withColumn("last_close", F.col("last_close").cast("decimal(18,4)"))
    got = {(r.symbol, r.broker): r.gain for r in broker_gains(trades, closes).collect()}
    assert got == {("A", "x"): 375, ("A", "y"): -225, ("A", "z"): -150, ("B", "x"): None}


def test_buying_streaks_match_a_plain_loop(spark, folder, expected):
    net, days = defaultdict(lambda: [0, 0, decimal.Decimal(0)]), defaultdict(set)
    for sym, day, broker, price, buy, sell, _ in expected[2]:
        days[sym].add(day)
        t = net[sym, broker, day]
        t[0], t[1], t[2] = t[0] + buy, t[1] + sell, t[2] + price * buy
    want = set()
    for sym, broker in {k[:2] for k in net}:
        order, run = sorted(days[sym]), []
        for day in [*order, None]:
            buy, sell, _ = net.get((sym, broker, day), (0, 0, 0))
            if day is not None and buy > sell:
                run.append(day)
                continue
            if len(run) >= 2:
                parts = [net[sym, broker, d] for d in run]
                bought = sum(p[0] for p in parts)
                want.add((sym, broker, run[0], run[-1], len(run), bought - sum(p[1] for p in parts),
                          round(float(sum(p[2] for p in parts)) / bought, 6), run[-1] == order[-1]))
            run = []
    got = {(*tuple(r)[:6], round(r.buy_price, 6), r.ongoing) for r in P.broker_buying_streaks(spark, folder).collect()}
    assert got == want


def test_watch_list_load_keeps_the_listed_symbols(spark, folder, expected):
    from bourse.sources.watch_lists import list_symbols
    listed = {r.symbol for r in list_symbols(spark.read.parquet(f"{folder}/watch_lists.parquet"), 1).collect()}
    got = sorted((tuple(r) for r in P.load_watch_list_broker_trades(spark, folder).collect()), key=str)
    assert got == sorted((t for t in expected[2] if t[0] in listed), key=str)


@pytest.mark.parametrize("job", [P.load_broker_trades, P.quarantine_broker_reports, P.broker_vwap, P.top_net_buyers, P.broker_gains, P.broker_buying_streaks],
                         ids=lambda job: job.__name__)
def test_payloads_are_decoded_once(spark, sf0001, monkeypatch, job):
    """However often a job reads the trades, one step decodes the reports."""
    from bourse.sources import broker_reports as SRC
    decoded = []
    whole = SRC.report_text
    monkeypatch.setattr(SRC, "report_text", lambda reports: decoded.append(1) or whole(reports))
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len(decoded) == 1 and plan.count("EvalPython") <= 1


def _load_as_batch(spark, sf0001):
    """The reports of a folder as one batch of the stream."""
    from bourse.session import work_folder
    from bourse.streaming.brokers import load_report_batch
    load_report_batch(spark, spark.read.parquet(f"{sf0001}/broker_reports.parquet"), work_folder(spark, "stream"), 0)


@pytest.mark.parametrize("job", [P.broker_buying_streaks, P.top_net_buyers, P.approx_active_brokers, _load_as_batch, P.broker_concentration, P.broker_gains], ids=lambda job: job.__name__)
def test_reports_are_decoded_a_few_at_a_time(spark, sf0001, monkeypatch, job):
    """Payloads are large: a Python worker decodes and returns a batch in parts."""
    from pyspark.util import PythonEvalType
    from bourse.sources import broker_reports as SRC
    plans, write = [], SRC.written_once
    monkeypatch.setattr(SRC, "written_once", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, name))
    job(spark, sf0001)
    assert len(plans) == 1 and re.search(rf"ArrowEvalPython .*, {PythonEvalType.SQL_SCALAR_ARROW_ITER_UDF}\b", plans[0])


def test_documents_are_decoded_a_few_at_a_time():
    import pyarrow as pa
    from bourse.sources.documents import _decode
    parts = list(_decode.func(iter([(pa.array([b"ok"] * 250), pa.array(["big5"] * 250))])))
    assert [len(part) for part in parts] == [100, 100, 50]
