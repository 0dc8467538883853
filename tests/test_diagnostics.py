"""Factor checks, gap filling and bar repair against plain pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from factorlake.operators.repair import MEASURES, bar_differences, mended_bars
from factorlake.plans.common import bars_of


def _table(frame: pd.DataFrame) -> pd.DataFrame:
    return frame.assign(date=pd.to_datetime(frame["date"])).sort_values(["code", "date"]).reset_index(drop=True)


def test_repair_finds_and_mends_every_difference_once(spark, odd):
    clean = bars_of(spark, odd)
    stored = clean.where("hash(code, date) % 7 <> 0").withColumn(
        "close", F.when(F.expr("hash(date, code) % 11 = 0"), F.col("close") + 1).otherwise(F.col("close"))).withColumn(
        "turnoverratio", F.when(F.expr("hash(date, code) % 13 = 0"), None).otherwise(F.col("turnoverratio"))).checkpoint()
    columns = ["code", "date", *MEASURES]
    ours, theirs = ({(r.code, r.date): r for r in t.select(*columns).collect()} for t in (stored, clean))
    want = {(k, "outdated" if k in ours else "missing", ours[k].close if k in ours else None, r.close)
            for k, r in theirs.items() if ours.get(k) != r}
    listed = bar_differences(stored, clean).checkpoint()
    got = {((r.code, r.date), r.status, r.stored_close, r.clean_close) for r in listed.collect()}
    assert got == want and {w[1] for w in want} == {"missing", "outdated"} and len(got) == listed.count()
    mended = mended_bars(stored, clean, listed)
    assert {(r.code, r.date): r for r in mended.select(*columns).collect()} == theirs
    assert mended.count() == len(theirs) and bar_differences(mended, clean).count() == 0
