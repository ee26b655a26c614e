"""Quote files: reading, typing, quarantine, file checks and bar loads."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from bourse.session import work_folder
from bourse.sources.snapshots import read_quote_files, read_snapshots, response_files, write_quote_files


def _file(file_id, day, records, landed="2024-01-10 15:00:00"):
    return (file_id, f"trading_{day}", landed, json.dumps(records))


def _quote(code, o, h, l, c, v):
    return {"Code": code, "OpeningPrice": o, "HighestPrice": h, "LowestPrice": l,
            "ClosingPrice": c, "TradeVolume": v}


FILES_SCHEMA = "file_id bigint, file_name string, landed_at string, content string"
HISTORY_SCHEMA = ("symbol string, rowid bigint, date string, open_price double, high_price double, "
                  "low_price double, close_price double, volume bigint")


def test_landed_responses_read_back_as_quote_records(spark, sf0001):
    responses = spark.read.parquet(f"{sf0001}/snapshot_responses.parquet")
    files = response_files(responses)
    path = work_folder(spark, "test-landed")
    write_quote_files(files, path)
    back = read_quote_files(spark, path)
    assert back.exceptAll(files).count() == 0 and files.exceptAll(back).count() == 0
    assert sorted(map(str, read_snapshots(back).collect())) == sorted(map(str, read_snapshots(files).collect()))
    assert read_snapshots(back).where("name is not null and trade_date is not null").count() > 0


def test_snapshot_folder_reads_like_the_table(spark, sf0001, tmp_path):
    from bourse.sources.snapshots import read_snapshot_folder, read_snapshots
    table = spark.read.parquet(f"{sf0001}/snapshot_files.parquet")
    rows = table.where("file_id <= 5").collect()
    for r in rows:
        (tmp_path / r.file_name).write_text(r.content, encoding="utf-8")
    got = read_snapshots(read_snapshot_folder(spark, str(tmp_path))).drop("file_id")
    want = read_snapshots(table.where("file_id <= 5")).drop("file_id")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_symbol_files_keep_leading_zeros(spark, tmp_path):
    from bourse.sources.watch_lists import read_symbol_files
    # A made-up symbol list for the test.
    (tmp_path / "list.csv").write_bytes("0050,元大台灣50\r\n6180,泰晶電子\r\n".encode("utf-8"))
    got = [(r.symbol, r.name) for r in read_symbol_files(spark, str(tmp_path)).collect()]
    assert sorted(got) == [("0050", "元大台灣50"), ("6180", "泰晶電子")]


def test_bars_without_a_close_are_left_out_of_the_series(spark):
    from bourse.operators import signals as S
    from bourse.operators.bars import typed_bars
    rows = [("A", i, f"2024-01-{i:02d}", 10.0, 10.0, 10.0, 10.0, 1) for i in range(1, 6)]
    hist = typed_bars(spark.createDataFrame(rows, HISTORY_SCHEMA))
    gap = spark.createDataFrame([("A", None, dt.date(2024, 1, 6), None, None, None, None, None)],
                                "symbol string, rowid bigint, date date, open decimal(18,4), "
                                "high decimal(18,4), low decimal(18,4), close decimal(18,4), volume bigint")
    series = S.chart_series(hist.unionByName(gap)).collect()
    assert len(series) == 5 and series[-1].ma5 == 10.0


def test_only_one_whole_json_array_counts(spark):
    from bourse.sources.snapshots import json_elements
    # Made-up file contents for the test, most of them corrupted.
    texts = {'[{"Code":"1"}][{"Code":"2"}]': None, '[{"Code":"1"}] x ]': None, '[1],[2]': None, ' [{"Code":"1"}]\n': 1, "[]": 0,
             '{"Code":"1"}': None, '[{"Code":"1"}': None, "": None, "null": None}
    rows = spark.createDataFrame([(t,) for t in texts], "content string")
    got = {r[0]: None if r[1] is None else len(r[1]) for r in rows.select("content", json_elements(F.col("content"))).collect()}
    assert got == texts
