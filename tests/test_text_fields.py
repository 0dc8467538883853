"""Dates and names of the landed feeds, read without format patterns or regular expressions that rescan the text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from factorlake.functions.dates import iso_date, ymd_date
from factorlake.sources.companies import strip_blank

# made-up texts, most of them malformed on purpose
TEXTS = ["20210105", "2021-01-05", "20210230", "2021-02-30", "20200229", "2020-02-29", "0000-00-00", "00000000", "2021-1-5",
         "2021", "2021-01", "2021-01-05\n", " 2021-01-05", "20210105 ", "2021-01-05T00:00", "2021010", "202101051", "", None]


def test_dates_equal_a_strict_parse_by_pattern(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    found = rows.select("t", ymd_date("t").alias("ymd"), iso_date("t").alias("iso"),
                        F.try_to_date("t", "yyyyMMdd").alias("ymd_want"),
                        F.try_to_date("t", "yyyy-MM-dd").alias("iso_want")).collect()
    assert all((r.ymd, r.iso) == (r.ymd_want, r.iso_want) for r in found)
    assert found[0].ymd == found[1].iso == dt.date(2021, 1, 5)


def test_names_lose_outer_white_space_only(spark):
    texts = [" a b\t", "\n\v\f\r 某 公司 \r\n", "a", "  ", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(strip_blank("t")).collect()] == ["a b", "某 公司", "a", "", "", None]


def test_no_feed_text_is_parsed_by_pattern(spark):
    rows = spark.createDataFrame([("20210105",)], "t string").select(ymd_date("t"), iso_date("t"), strip_blank("t"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan and "regexp_replace" not in plan
