"""Work that is the same for many columns, factors or dates is done once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from factorlake.operators import factors as fx
from factorlake.plans import market_jobs

BAR = "code string, date date, P_change double, turnoverratio double, holding_return double"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _bars(spark):
    first = dt.date(2020, 1, 1)
    return spark.createDataFrame([("000001", first + dt.timedelta(n), n % 7 - 3.0, 1.0 + n % 3, 0.1) for n in range(30)], BAR)


def test_an_earlier_row_is_looked_up_once_for_all_its_totals(spark):
    deviations = fx.return_std(_bars(spark))
    assert _plan(deviations).count("lag(") == len(fx.MONTHS)
    last = deviations.orderBy(F.desc("date")).first()
    want = spark.createDataFrame([(n % 7 - 3.0,) for n in range(8, 30)], "x double").select(F.stddev_pop("x")).first()[0]
    assert abs(last["rr_std_1m"] - want) < 1e-9 and last["rr_std_3m"] is None


def test_volatilities_are_computed_once_for_the_market_and_the_industries(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(n) for n in range(30)]
    bars = spark.createDataFrame(
        [("000001", "000001.SZ", day, *[10.0 + (n % 4) ** 2] * 4, 100, 5.0) for n, day in enumerate(days)],
        "code string, ts_code string, date date, open double, high double, low double, close double, volume long, amount double")
    panel = market_jobs.daily_panel(
        bars, bars.select("date"), spark.createDataFrame([("000001.SZ", "Banks", "L")], "ts_code string, industry string, list_status string"),
        spark.createDataFrame([("000001.SZ",)], "con_code string"), spark.createDataFrame([], "code string, date date, grades double"))
    assert "stddev_samp" not in _plan(panel)
    rows = panel.orderBy("date").collect()
    assert len(rows) == 30 and rows[3]["mkt_volatility"] is None and rows[-1]["mkt_volatility"] == rows[-1]["ind_volatility"]
