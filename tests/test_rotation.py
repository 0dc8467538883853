"""Pool rotation on small hand-built periods, against a plain-Python fold."""

from __future__ import annotations

import datetime as dt

from factorlake.operators import selection as sel

SCHEMA = "remarks string, select_dt date, start_dt date, end_dt date, select_code array<string>, prob map<string,double>"


def _day(n: int) -> dt.date:
    return dt.date(2021, 1, 1) + dt.timedelta(days=31 * n)


def _period(remarks, n, top, prob):
    return (remarks, _day(n), _day(n) + dt.timedelta(days=1), _day(n + 1), top, prob)


def _fold(periods, start=None):
    """The rotation rule written as a loop over one strategy's periods."""
    pools, pool = [], start
    for top, prob in periods:
        if pool is None:
            pool = list(top)
        else:
            cands = [c for c in pool if c not in top]
            new = pool
            if cands:
                scores = [prob.get(c, 1.0) for c in cands]
                victim = cands[scores.index(min(scores))]
                remaining = [c for c in pool if c != victim]
                joiners = [c for c in top if c not in remaining]
                if joiners:
                    new = remaining + [joiners[0]]
            pool = new
        pools.append(list(pool))
    return pools


def test_worked_case(spark):
    rows = [
        _period("s", 0, ["A", "B", "C"], {"A": 0.9, "B": 0.8, "C": 0.7}),
        _period("s", 1, ["D", "E", "A"], {"D": 0.9, "E": 0.8, "A": 0.7, "B": 0.3, "C": 0.2}),
        _period("s", 2, ["E", "F", "D"], {"E": 0.9, "F": 0.8, "D": 0.7, "A": 0.6}),
    ]
    got = sel.rotate_pools(spark.createDataFrame(rows, SCHEMA)).orderBy("select_dt").collect()
    assert [r.select_code for r in got] == [["A", "B", "C"], ["A", "B", "D"], ["B", "D", "E"]]


def test_odd_periods_match_a_plain_fold(spark):
    # Odd rows: a top list equal to the pool (no swap), every candidate
    # unscored (all 1, earliest leaves), an empty top list, tied scores, and
    # a second strategy whose periods arrive out of order.
    s = [
        (["A", "B", "C"], {"A": 0.5}),
        (["A", "B", "C"], {"A": 0.5, "B": 0.4, "C": 0.3}),
        (["X", "Y", "Z"], {"X": 0.9, "Y": 0.8, "Z": 0.7}),
        ([], {}),
        (["Q", "Y", "X"], {"Q": 0.9, "B": 0.2, "C": 0.2, "Y": 0.1}),
    ]
    t = [(["K", "L"], {"K": 0.6, "L": 0.5}), (["M", "K"], {"M": 0.9, "K": 0.8, "L": 0.1})]
    rows = [_period("s", i, top, prob) for i, (top, prob) in enumerate(s)]
    rows += [_period("t", i, top, prob) for i, (top, prob) in reversed(list(enumerate(t)))]
    got = sel.rotate_pools(spark.createDataFrame(rows, SCHEMA)).orderBy("remarks", "select_dt").collect()
    assert [r.select_code for r in got if r.remarks == "s"] == _fold(s)
    assert [r.select_code for r in got if r.remarks == "t"] == _fold(t)


def test_advance_scores_stored_holdings_missing_from_the_new_top_list(spark):
    stored = spark.createDataFrame(
        [("s", _day(0), _day(0), _day(1), ["A", "B", "C"])],
        "remarks string, select_dt date, start_dt date, end_dt date, select_code array<string>")
    # B and C were never picked in the new period but are scored there.
    new = spark.createDataFrame([_period("s", 1, ["D", "A", "E"], {"D": 0.9, "A": 0.8, "E": 0.7,
                                                                   "B": 0.6, "C": 0.1})], SCHEMA)
    got = sel.advance_pools(stored, new).orderBy("select_dt").collect()
    assert [r.select_code for r in got] == [["A", "B", "C"], ["A", "B", "D"]]
    again = sel.advance_pools(sel.advance_pools(stored, new), new).count()
    assert again == 2


def test_rotation_of_landed_top_picks_matches_a_plain_fold(spark, small):
    from factorlake.plans import selection_jobs

    picks = selection_jobs.picks_of(spark, small)
    got = {(r.remarks, r.select_dt): list(r.select_code) for r in sel.rotate_pools(picks).collect()}
    rows = sorted(picks.collect(), key=lambda r: (r.remarks, r.select_dt))
    assert len(got) == len(rows) > 0
    for remarks in {r.remarks for r in rows}:
        mine = [r for r in rows if r.remarks == remarks]
        want = _fold([(list(r.select_code), dict(r.prob)) for r in mine])
        assert [got[(remarks, r.select_dt)] for r in mine] == want
