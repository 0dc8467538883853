"""Streams against brute-force replays of their landing batches, and restart behaviour.

The landing folder is built by splitting a landed table into one file per
landing batch (or fetch day), written in order, so the file stream sees
them arrive one by one.
"""

from __future__ import annotations

import os
import tempfile
import time

import pandas as pd
import pyarrow.parquet as pq

from factorlake.streaming.bars import stream_bars
from factorlake.streaming.sentiment import stream_sentiment


def _split(src: str, key, dest: str) -> None:
    table = pq.read_table(src).to_pandas()
    os.makedirs(dest)
    for i, (_, part) in enumerate(sorted(table.groupby(key(table)), key=lambda kv: kv[0])):
        path = os.path.join(dest, f"part-{i:05d}.parquet")
        part.to_parquet(path, index=False)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    time.sleep(0.01)


def _bars_by_replay(landed: pd.DataFrame) -> pd.DataFrame:
    """Apply landing batches one by one with a per-stock high-water mark."""
    stored, marks = [], {}
    for _, batch in sorted(landed.groupby("batch_id"), key=lambda kv: kv[0]):
        latest = batch.sort_values("landed_at").groupby(["ts_code", "trade_date"], as_index=False).last()
        keep = [r for r in latest.itertuples(index=False)
                if r.ts_code not in marks or r.trade_date > marks[r.ts_code]]
        for r in keep:
            stored.append((r.ts_code.split(".")[0], r.trade_date, r.close, r.batch_id))
        for r in keep:
            marks[r.ts_code] = max(marks.get(r.ts_code, r.trade_date), r.trade_date)
    return pd.DataFrame(stored, columns=["code", "trade_date", "close", "batch_id"])


def test_stream_bars_matches_replay_and_restarts(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-bars-")
    landing = os.path.join(scratch, "landing")
    _split(os.path.join(odd, "daily_bars.parquet"), lambda t: t["batch_id"], landing)
    table = os.path.join(scratch, "bars")
    ck = os.path.join(scratch, "ck")
    got = stream_bars(spark, landing, table, checkpoint=ck, max_files_per_trigger=150).toPandas()
    want = _bars_by_replay(pq.read_table(os.path.join(odd, "daily_bars.parquet")).to_pandas())
    got_keys = sorted(zip(got["code"], got["date"].astype(str).str.replace("-", ""), got["batch_id"]))
    want_keys = sorted(zip(want["code"], want["trade_date"], want["batch_id"]))
    assert got_keys == want_keys
    assert len(got) > 0
    again = stream_bars(spark, landing, table, checkpoint=ck).count()
    assert again == len(got)


def test_stream_bars_in_one_micro_batch_equals_many(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-bars-one-")
    one = stream_bars(spark, os.path.join(odd, "daily_bars.parquet"), os.path.join(scratch, "t"),
                      checkpoint=os.path.join(scratch, "ck"))
    landing = os.path.join(scratch, "landing")
    _split(os.path.join(odd, "daily_bars.parquet"), lambda t: t["batch_id"], landing)
    many = stream_bars(spark, landing, os.path.join(scratch, "t2"), checkpoint=os.path.join(scratch, "ck2"),
                       max_files_per_trigger=100)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_landing_batches_may_be_split_over_micro_batches(spark, tmp_path):
    # made-up bars: each landing batch comes in two files; a day in both keeps its later landing, late days go
    rows = [  # batch, stock, day, close, minute of landing
        (1, "600000.SH", 5, 1.0, 0), (1, "600000.SH", 4, 0.9, 1), (1, "000001.SZ", 5, 7.0, 0), (1, "600000.SH", 5, 1.1, 2),
        (2, "600000.SH", 7, 1.2, 3), (2, "600000.SH", 6, 1.3, 4), (2, "600000.SH", 5, 9.9, 5), (2, "000001.SZ", 4, 7.1, 5),
        (3, "000001.SZ", 6, 7.2, 6), (3, "600000.SH", 7, 9.9, 7), (3, "600000.SH", 8, 1.4, 7), (3, "000001.SZ", 7, 7.3, 8)]
    table = pd.DataFrame([(code, f"202101{day:02d}", *[close] * 7, 1.0, 1.0, 0.5, batch,
                           pd.Timestamp(2021, 1, 10, batch, minute)) for batch, code, day, close, minute in rows],
                         columns=["ts_code", "trade_date", "open", "high", "low", "close", "pre_close", "change",
                                  "pct_chg", "vol", "amount", "turnover_rate", "batch_id", "landed_at"])
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(6):
        path = landing / f"part-{i}.parquet"
        table[2 * i:2 * i + 2].to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    want = sorted(_bars_by_replay(table)[["code", "trade_date", "close"]].itertuples(index=False, name=None))
    for name, files in (("halves", 1), ("uneven", 4)):
        got = stream_bars(spark, str(landing), str(tmp_path / name), str(tmp_path / f"{name}-ck"), files).collect()
        assert sorted((r.code, r.date.strftime("%Y%m%d"), r.close) for r in got) == want


def _sentiment_by_replay(events: pd.DataFrame, companies: pd.DataFrame, weights: pd.DataFrame) -> dict:
    """Fold fetch days in order, pooling stored values with each day's distinct payload totals."""
    members = companies[companies["ts_code"].isin(set(weights["con_code"])) & companies["fullname"].notna()]
    names = {}
    for r in members.itertuples(index=False):
        names.setdefault(r.fullname.strip(), set()).add(r.ts_code.split(".")[0])
    ok = events[events["obj_present"]].copy()
    ok["date"] = pd.to_datetime(ok["event_date"], format="%Y-%m-%d", errors="coerce").dt.date
    ok = ok[ok["date"].notna()]
    ok["name"] = ok["fullname"].str.strip()
    ok["day"] = ok["fetched_at"].dt.date
    totals = ok.groupby(["payload_id", "name", "date", "day"], as_index=False).agg(
        total=("grade", lambda g: g.sum(min_count=1)))
    totals["total"] = totals["total"].round(4)
    history: dict = {}
    for _, day in sorted(totals.groupby("day"), key=lambda kv: kv[0]):
        pooled: dict = {}
        for r in day.itertuples(index=False):
            for code in names.get(r.name, ()):
                vals = pooled.setdefault((code, r.date), set())
                if not pd.isna(r.total):
                    vals.add(r.total)
        for k, vals in pooled.items():
            if history.get(k) is not None:
                vals = vals | {history[k]}
            history[k] = sum(vals) / len(vals) if vals else None
    return history


def test_stream_sentiment_matches_replay(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-sent-")
    landing = os.path.join(scratch, "landing")
    _split(os.path.join(odd, "news_events.parquet"), lambda t: t["fetched_at"].dt.date, landing)
    companies = spark.read.parquet(os.path.join(odd, "companies.parquet"))
    weights = spark.read.parquet(os.path.join(odd, "index_weights.parquet"))
    table = os.path.join(scratch, "history")
    got = stream_sentiment(spark, landing, companies, weights, table, checkpoint=os.path.join(scratch, "ck"),
                           backup=os.path.join(scratch, "backup"), max_files_per_trigger=150).toPandas()
    want = _sentiment_by_replay(pq.read_table(os.path.join(odd, "news_events.parquet")).to_pandas(),
                                pq.read_table(os.path.join(odd, "companies.parquet")).to_pandas(),
                                pq.read_table(os.path.join(odd, "index_weights.parquet")).to_pandas())
    got_map = {(r.code, r.date): r.grades for r in got.itertuples(index=False)}
    assert set(got_map) == set(want) and len(want) > 0
    assert all((got_map[k] is None or pd.isna(got_map[k])) if want[k] is None else abs(got_map[k] - want[k]) < 1e-9
               for k in want)
    again = stream_sentiment(spark, landing, companies, weights, table, checkpoint=os.path.join(scratch, "ck"))
    assert again.count() == len(got)


def test_stream_sentiment_keeps_previous_history_as_backup(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-sent-bk-")
    landing = os.path.join(scratch, "landing")
    _split(os.path.join(odd, "news_events.parquet"), lambda t: t["fetched_at"].dt.year, landing)
    companies = spark.read.parquet(os.path.join(odd, "companies.parquet"))
    weights = spark.read.parquet(os.path.join(odd, "index_weights.parquet"))
    stream_sentiment(spark, landing, companies, weights, os.path.join(scratch, "h"),
                     checkpoint=os.path.join(scratch, "ck"), backup=os.path.join(scratch, "backup"),
                     max_files_per_trigger=1)
    versions = spark.read.parquet(os.path.join(scratch, "h", "history"))
    backups = spark.read.parquet(os.path.join(scratch, "backup"))
    names = sorted(r[0] for r in versions.select("version").distinct().collect())
    saved = sorted(r[0] for r in backups.select("version").distinct().collect())
    assert len(names) > 1 and len(saved) == len(names) - 1
    previous = versions.where(versions.version == names[-2]).drop("version")
    backup = backups.where(backups.version == saved[-1]).drop("version")
    assert previous.exceptAll(backup).count() == 0 and backup.exceptAll(previous).count() == 0


def test_late_and_split_payloads_give_the_same_history(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-sent-late-")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    events = pq.read_table(os.path.join(odd, "news_events.parquet")).to_pandas()
    companies = spark.read.parquet(os.path.join(odd, "companies.parquet"))
    weights = spark.read.parquet(os.path.join(odd, "index_weights.parquet"))
    # every second row comes first, the rest of the same payloads and days a run later, with a new checkpoint
    for run in (0, 1):
        events.iloc[run::2].to_parquet(os.path.join(landing, f"{run}.parquet"), index=False)
        got = stream_sentiment(spark, landing, companies, weights, os.path.join(scratch, "h"),
                               checkpoint=os.path.join(scratch, f"ck{run}")).toPandas()
    want = _sentiment_by_replay(events, pq.read_table(os.path.join(odd, "companies.parquet")).to_pandas(),
                                pq.read_table(os.path.join(odd, "index_weights.parquet")).to_pandas())
    got_map = {(r.code, r.date): r.grades for r in got.itertuples(index=False)}
    assert len(got) == len(got_map) and set(got_map) == set(want)
    assert all(pd.isna(got_map[k]) if want[k] is None else abs(got_map[k] - want[k]) < 1e-9 for k in want)


def test_a_new_checkpoint_applies_files_landed_since(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-bars-new-")
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "t")
    bars = pq.read_table(os.path.join(odd, "daily_bars.parquet"))
    early = bars.column("batch_id").to_pandas() < bars.column("batch_id").to_pandas().median()
    os.makedirs(landing)
    pq.write_table(bars.filter(early.to_numpy()), os.path.join(landing, "a.parquet"))
    stream_bars(spark, landing, table, checkpoint=os.path.join(scratch, "ck1"))
    pq.write_table(bars.filter(~early.to_numpy()), os.path.join(landing, "b.parquet"))
    restarted = stream_bars(spark, landing, table, checkpoint=os.path.join(scratch, "ck2"))
    whole = stream_bars(spark, landing, os.path.join(scratch, "t2"), checkpoint=os.path.join(scratch, "ck3"))
    assert restarted.exceptAll(whole).count() == 0 and whole.exceptAll(restarted).count() == 0
