"""The nearest past change: equal to a plain search, without an array of the past on every row."""

from __future__ import annotations

import math
import random

from factorlake.operators import factors as fx


def test_decayed_momentum_equals_a_plain_search(spark):
    rng = random.Random(11)  # made-up changes with many ties and one gap
    changes = {"000001": [rng.randrange(-4, 5) / 2 for _ in range(150)], "000002": [1.0] * 30, "000003": [2.0]}
    changes["000001"][40] = None
    rows = [(code, day, p, 2.0) for code, ps in changes.items() for day, p in enumerate(ps)]
    rng.shuffle(rows)
    bars = spark.createDataFrame(rows, "code string, date int, P_change double, turnoverratio double")
    got = {(r.code, r.date): r for r in fx.decayed_momentum(bars, (1, 3)).collect()}
    assert len(got) == len(rows)
    for code, day, today, turnover in rows:
        for month in (1, 3):
            past = changes[code][max(0, day - 22 * month + 1):day]
            want = None
            if len(past) == 22 * month - 1 and None not in past and today is not None:
                gaps = [abs(p - today) for p in past]
                want = today * turnover * math.exp(-(len(past) - gaps.index(min(gaps))) / (4 * month))
            value = got[code, day][f"momentum_return_exp{month}m"]
            assert value == want if want is None else abs(value - want) < 1e-12


def test_no_row_carries_its_whole_past(spark):
    bars = spark.createDataFrame([("000001", 1, 1.0)], "code string, date int, P_change double")
    assert not [f for f in fx.with_nearest_changes(bars).schema if f.dataType.typeName() == "array"]
