"""File layouts: exact round trips through per-stock CSVs, statement files and pool CSVs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile


from factorlake.plans.common import bars_of
from factorlake.sources.files import read_bar_files, read_pool_history, read_statement_files, write_pool_history
from factorlake.sources.sinks import BY_CODE_COLUMNS, write_by_code


def test_bars_round_trip_through_per_stock_files(spark, odd):
    bars = bars_of(spark, odd).select("code", *BY_CODE_COLUMNS)
    path = os.path.join(tempfile.mkdtemp(prefix="bars-files-"), "by_code")
    write_by_code(bars, path)
    back = read_bar_files(spark, path).select("code", *BY_CODE_COLUMNS)
    assert back.count() == bars.count() > 0
    assert back.exceptAll(bars).count() == 0 and bars.exceptAll(back).count() == 0


def test_bar_files_named_by_code_read_by_header_names(spark, tmp_path):
    (tmp_path / "000001.csv").write_text("close,date,open\n10.5,2021-01-04,10.0\n11.0,2021-01-05,10.6\n")
    (tmp_path / "600000.csv").write_text("close,date,open\n7.25,20210104,7.0\n")
    got = sorted(read_bar_files(spark, str(tmp_path)).collect())
    assert [(r.code, r.date, r.open, r.close) for r in got] == [
        ("000001", dt.date(2021, 1, 4), 10.0, 10.5), ("000001", dt.date(2021, 1, 5), 10.6, 11.0),
        ("600000", dt.date(2021, 1, 4), 7.0, 7.25)]


def test_statement_files_with_two_header_layouts(spark, tmp_path):
    # Made-up statement items; the second file adds a column and reorders the others.
    profit = tmp_path / "profit"
    profit.mkdir()
    (profit / "2020Q4.csv").write_text("code,name,roe\n1,Alpha,5.5\n600000,Beta,--\n")
    (profit / "2021Q1.csv").write_text("name,code,net_profit_ratio,roe\nAlpha,000001,12.0,1.25\n")
    (profit / "notes.txt").write_text("not a statement file\n")
    growth = tmp_path / "growth"
    growth.mkdir()
    (growth / "2021Q1.csv").write_text("code,name,mbrg\n000001,Alpha,NaN\n")
    got = read_statement_files(spark, str(tmp_path), kinds=("profit", "growth", "cashflow"))
    rows = sorted((r.kind, r.year, r.quarter, r.code, r.roe, r.net_profit_ratio, r.mbrg) for r in got.collect())
    assert rows == [("growth", 2021, 1, "000001", None, None, "NaN"),
                    ("profit", 2020, 4, "1", "5.5", None, None),
                    ("profit", 2020, 4, "600000", "--", None, None),
                    ("profit", 2021, 1, "000001", "1.25", "12.0", None)]


def test_pools_round_trip_and_python_literals(spark, tmp_path):
    pools = spark.createDataFrame(
        [("alpha_hs300", dt.date(2021, 1, 29), dt.date(2021, 2, 1), dt.date(2021, 2, 26), ["600000", "000001"],
          {"600000": 0.75, "000001": 0.5}, 0.012),
         ("alpha_sh50", dt.date(2021, 1, 29), dt.date(2021, 2, 1), dt.date(2021, 2, 26), [], {}, None)],
        "remarks string, select_dt date, start_dt date, end_dt date, select_code array<string>, "
        "prob map<string,double>, cum_returns_1m double")
    path = str(tmp_path / "pools")
    write_pool_history(pools, path)
    back = read_pool_history(spark, path)
    assert sorted(back.collect()) == sorted(pools.collect())
    literal = tmp_path / "literal.csv"
    literal.write_text('remarks,select_dt,select_code,prob\n'
                       'alpha_hs300,2021-01-29,"[\'600000\', \'000001\']","{\'600000\': 0.75}"\n')
    row = read_pool_history(spark, str(literal)).first()
    assert row.select_code == ["600000", "000001"] and row.prob == {"600000": 0.75}
