"""Ingest jobs: landed feeds into the clean tables the research reads.

Each job that must publish its table writes a new version under the
session's output folder (or ``out``) and returns the written table, which
also cuts the lineage for whatever reads it next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from factorlake.functions.dates import ymd_date
from factorlake.operators import panel, universe
from factorlake.plans.common import bar_table, bars_of, publish, table_path, tables
from factorlake.sources import companies as comp
from factorlake.sources import membership as mem
from factorlake.sources import sentiment as sent
from factorlake.sources.benchmarks import load_benchmarks as _benchmarks
from factorlake.sources.calendar import trading_days
from factorlake.sources.sinks import BY_CODE_COLUMNS, write_by_code
from factorlake.sources.bars import CLEAN_BARS_SQL
from factorlake.sources.statements import METRICS
from factorlake.sources.statements import consolidate_statements as _consolidate


def load_daily_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the clean bars table: one row per stock and trading day, latest landing winning."""
    bars = bar_table(bars_of(spark, root)).sortWithinPartitions("code", "date")
    return publish(spark, bars, "bars", out)


def load_benchmarks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish daily index returns: ``index_name, date, returns_mkt, close_mkt``."""
    return publish(spark, _benchmarks(tables(spark, root).index_bars), "benchmarks", out)


def load_membership(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish index membership snapshots: ``index_name, date, code``."""
    return publish(spark, mem.load_membership(tables(spark, root).index_weights), "membership", out)


COMPANY_COLUMNS = ("code", "exchange", "name", "fullname", "industry", "area", "list_date", "delist_date",
                   "delisted", "paused", "risk_warned")


def load_company_master(spark: SparkSession, root: str) -> DataFrame:
    """The typed company master, one row per company."""
    return comp.company_master(tables(spark, root).companies).select(*COMPANY_COLUMNS)


def load_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trimmed blocked codes with the date each was first blocked."""
    return comp.load_blacklist(tables(spark, root).blocked_codes)


def consolidate_statements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the fundamentals table: one row per company and publication date."""
    t = tables(spark, root)
    return publish(spark, _consolidate(t.report_dates, t.fin_statements), "fundamentals", out)


def sentiment_of(spark: SparkSession, root: str) -> DataFrame:
    """``code, date, grades`` for index members, unpublished."""
    t = tables(spark, root)
    return sent.daily_sentiment(sent.payload_code_totals(t.news_events, t.companies, t.index_weights))


def load_sentiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish daily sentiment per index member and day, and a count of failed fetches.

    The failed-fetch count goes to the ``sentiment_fetches`` table beside it.
    """
    t = tables(spark, root)
    publish(spark, sent.failed_payloads(t.news_events), "sentiment_fetches",
            None if out is None else out.rstrip("/") + "_fetches")
    return publish(spark, sentiment_of(spark, root), "sentiment", out)


def sentiment_fetch_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per fetch day, payloads fetched and failed, and company days restated and revised.

    The companies whose fetch failed go to the ``failed_fetches`` table.
    """
    news = tables(spark, root).news_events
    publish(spark, sent.failed_fetches(news), "failed_fetches", out)
    return sent.fetch_audit(news)


def latest_landing_day(daily_bars: DataFrame) -> dt.date:
    return daily_bars.select(F.max(F.to_date("landed_at"))).scalar()


def ingest_audit(spark: SparkSession, root: str, day: str | dt.date | None = None,
                 out: str | None = None) -> DataFrame:
    """Publish, for landing day ``day``, which listed stocks got new bars.

    ``status`` is ``no_data`` when nothing landed that day, ``appended`` when
    a landed row is later than the stock's latest earlier-landed day, else
    ``up_to_date``.  Bars are reduced to one row per stock (and one per stock
    and new day) before meeting the company master.
    """
    t = tables(spark, root)
    landed = t.daily_bars
    d = F.lit(day if day is not None else latest_landing_day(landed)).cast("date")
    rows = landed.select("ts_code", ymd_date("trade_date").alias("date"), F.to_date("landed_at").alias("ld"))
    per_stock = rows.groupBy("ts_code").agg(
        F.max(F.when(F.col("ld") < d, F.col("date"))).alias("prior_last"),
        F.count_if(F.col("ld") == d).alias("landed"))
    today = rows.where(F.col("ld") == d).select("ts_code", "date").distinct()
    new_days = (today.join(per_stock.select("ts_code", "prior_last"), "ts_code")
                .where(F.col("prior_last").isNull() | (F.col("date") > F.col("prior_last")))
                .groupBy("ts_code").agg(F.count("*").alias("new_days")))
    companies = t.companies.select(
        "ts_code", F.col("symbol").alias("code"),
        ymd_date("list_date").alias("list_date"), ymd_date("delist_date").alias("delist_date"))
    listed = companies.where((F.col("list_date") <= d) &
                             (F.col("delist_date").isNull() | (F.col("delist_date") >= d)))
    joined = listed.join(per_stock, "ts_code", "left").join(new_days, "ts_code", "left")
    n_new = F.coalesce(F.col("new_days"), F.lit(0)).cast("long")
    status = (F.when(F.coalesce(F.col("landed"), F.lit(0)) == 0, "no_data")
              .when(n_new > 0, "appended").otherwise("up_to_date"))
    audit = joined.select("code", "prior_last", status.alias("status"), n_new.alias("new_days"))
    return publish(spark, audit, "ingest_audit", out)


EXPORT_SCHEMA = StructType([
    StructField("date", DateType()), StructField("open", DoubleType()), StructField("high", DoubleType()),
    StructField("low", DoubleType()), StructField("close", DoubleType()), StructField("volume", LongType()),
    StructField("amount", DoubleType()), StructField("P_change", DoubleType()),
    StructField("Price_change", DoubleType()), StructField("turnoverratio", DoubleType()),
    StructField("code", StringType()),
])


def export_bars_by_code(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one CSV file set per stock (``code=<code>`` folders) and report what was written.

    The report is read back from the written files: rows, first and last
    date per code.
    """
    path = f"{table_path(spark, 'bars_by_code', out)}/run-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    write_by_code(bars_of(spark, root), path, BY_CODE_COLUMNS)
    written = spark.read.schema(EXPORT_SCHEMA).option("header", True).csv(path)
    return written.groupBy("code").agg(
        F.count("*").alias("rows_written"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def validate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Per stock: missing and extra days against the calendar, NULL cells and repeated landings."""
    t = tables(spark, root)
    bars = bars_of(spark, root)
    calendar = t.trade_calendar.select(ymd_date("cal_date").alias("date"), F.col("is_open").cast("int"))
    landed = t.daily_bars.groupBy(F.substring_index("ts_code", ".", 1).alias("code")).agg(
        F.count("*").alias("landed_rows"))
    return panel.validate_bars(bars, landed, calendar)


def build_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every stock ever in either index, with its membership span and delisting state."""
    t = tables(spark, root)
    return universe.build_universe(t.index_weights, t.companies)


def membership_profile(spark: SparkSession, root: str, before: str = "2020-01-01") -> DataFrame:
    """Per index: rows, snapshots, members on snapshots before ``before`` and NULL weights."""
    return universe.membership_profile(tables(spark, root).index_weights, before)


def fill_suspensions(spark: SparkSession, root: str) -> DataFrame:
    """A gap-free daily price series per stock, suspended days filled from the last close."""
    t = tables(spark, root)
    delisted = t.companies.where(F.col("list_status") == "D").select("ts_code")
    return panel.fill_suspensions(bars_of(spark, root), trading_days(t.trade_calendar), delisted)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_TRIM = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"
_YMD = "try_strptime({}, '%Y%m%d')::DATE"

LOAD_DAILY_BARS_SQL = f"""
SELECT code, exchange, date, open, high, low, close, Price_change, P_change, volume, amount,
       turnoverratio, batch_id
FROM ({CLEAN_BARS_SQL})
"""

LOAD_BENCHMARKS_SQL = f"""
SELECT index_code AS index_name, {_YMD.format('trade_date')} AS date,
       pct_chg / 100 AS returns_mkt, close AS close_mkt
FROM index_bars
"""

LOAD_MEMBERSHIP_SQL = f"""
SELECT DISTINCT index_code AS index_name, {_YMD.format('trade_date')} AS date,
       split_part(con_code, '.', 1) AS code
FROM index_weights
"""

LOAD_COMPANY_MASTER_SQL = f"""
SELECT symbol AS code, split_part(ts_code, '.', 2) AS exchange, name,
       {_TRIM.format('fullname')} AS fullname, industry, area,
       {_YMD.format('list_date')} AS list_date, {_YMD.format('delist_date')} AS delist_date,
       list_status = 'D' AS delisted, list_status = 'P' AS paused,
       coalesce(starts_with(name, '*ST'), false) AS risk_warned
FROM companies
"""

LOAD_BLACKLIST_SQL = f"""
SELECT {_TRIM.format('code_field')} AS code, min({_YMD.format('added_on')}) AS first_added
FROM blocked_codes GROUP BY 1
"""

_METRIC = ("CASE WHEN isnan(TRY_CAST(trim({0}) AS DOUBLE)) OR isinf(TRY_CAST(trim({0}) AS DOUBLE)) THEN NULL "
           "ELSE TRY_CAST(trim({0}) AS DOUBLE) END AS {0}")

CONSOLIDATE_STATEMENTS_SQL = """
WITH r AS (
  SELECT DISTINCT lpad(trim(code), 6, '0') AS code, year, quarter,
    coalesce(
      try_strptime(CAST(CASE WHEN quarter = 4 THEN year + 1 ELSE year END AS VARCHAR) || '-' || trim(report_date),
                   '%Y-%m-%d')::DATE,
      CASE quarter WHEN 1 THEN make_date(year, 4, 15) WHEN 2 THEN make_date(year, 8, 31)
                   WHEN 3 THEN make_date(year, 10, 31) ELSE make_date(year + 1, 4, 30) END) AS report_date
  FROM report_dates),
s AS (
  SELECT lpad(trim(code), 6, '0') AS code, year, quarter, """ + ", ".join(_METRIC.format(m) for m in METRICS) + """
  FROM fin_statements)
SELECT r.code, r.report_date, """ + ", ".join(f"avg(s.{m}) AS {m}" for m in METRICS) + """
FROM r LEFT JOIN s ON s.code = r.code AND s.year = r.year AND s.quarter = r.quarter
GROUP BY r.code, r.report_date
"""

MEMBER_NAMES_SQL = f"""
SELECT DISTINCT {_TRIM.format('fullname')} AS name_key, split_part(ts_code, '.', 1) AS code
FROM companies WHERE fullname IS NOT NULL AND ts_code IN (SELECT con_code FROM index_weights)
"""

PAYLOAD_TOTALS_SQL = f"""
SELECT payload_id, {_TRIM.format('fullname')} AS name_key, min(fetched_at) AS fetched_at,
       try_strptime(event_date, '%Y-%m-%d')::DATE AS date,
       round_even(sum(grade)::DECIMAL(38, 10), 4)::DOUBLE AS total
FROM news_events
WHERE obj_present AND try_strptime(event_date, '%Y-%m-%d') IS NOT NULL
GROUP BY payload_id, name_key, date
"""

LOAD_SENTIMENT_SQL = f"""
WITH t AS ({PAYLOAD_TOTALS_SQL}), m AS ({MEMBER_NAMES_SQL}),
d AS (SELECT DISTINCT m.code, t.date, t.total FROM t JOIN m USING (name_key))
SELECT code, date, avg(total) AS grades FROM d GROUP BY code, date
"""

SENTIMENT_FETCH_AUDIT_SQL = """
WITH p AS (SELECT fetched_at::DATE AS fetch_day, payload_id, bool_or(obj_present) AS ok
           FROM news_events GROUP BY ALL),
t AS (SELECT fetched_at::DATE AS fetch_day, payload_id, regexp_replace(fullname, '^\\s+|\\s+$', '', 'g') AS name,
             try_strptime(event_date, '%Y-%m-%d')::DATE AS date, round_even(sum(grade), 4) AS total
      FROM news_events WHERE obj_present AND try_strptime(event_date, '%Y-%m-%d') IS NOT NULL
      GROUP BY ALL HAVING sum(grade) IS NOT NULL),
r AS (SELECT fetch_day, name, date, bool_or(NOT EXISTS (
                 SELECT 1 FROM t o WHERE o.name = t.name AND o.date = t.date AND o.total = t.total
                                     AND o.fetch_day < t.fetch_day)) AS revised
      FROM t WHERE EXISTS (SELECT 1 FROM t o WHERE o.name = t.name AND o.date = t.date AND o.fetch_day < t.fetch_day)
      GROUP BY ALL),
d AS (SELECT fetch_day, count(*) AS restated_days, count(*) FILTER (revised) AS revised_days FROM r GROUP BY ALL)
SELECT fetch_day, count(*) AS payloads, count(*) FILTER (NOT ok) AS failed,
       coalesce(max(restated_days), 0) AS restated_days, coalesce(max(revised_days), 0) AS revised_days
FROM p LEFT JOIN d USING (fetch_day) GROUP BY fetch_day
"""

INGEST_AUDIT_SQL = f"""
WITH p AS (SELECT max(landed_at::DATE) AS d FROM daily_bars),
b AS (SELECT ts_code, {_YMD.format('trade_date')} AS date, landed_at::DATE AS ld FROM daily_bars),
s AS (SELECT ts_code, max(CASE WHEN ld < (SELECT d FROM p) THEN date END) AS prior_last,
             count(CASE WHEN ld = (SELECT d FROM p) THEN 1 END) AS landed
      FROM b GROUP BY ts_code),
n AS (SELECT s.ts_code, count(DISTINCT b.date) AS new_days
      FROM b JOIN s USING (ts_code)
      WHERE b.ld = (SELECT d FROM p) AND (s.prior_last IS NULL OR b.date > s.prior_last)
      GROUP BY s.ts_code),
c AS (SELECT ts_code, symbol AS code FROM companies
      WHERE {_YMD.format('list_date')} <= (SELECT d FROM p)
        AND (delist_date IS NULL OR {_YMD.format('delist_date')} >= (SELECT d FROM p)))
SELECT c.code, s.prior_last,
       CASE WHEN coalesce(s.landed, 0) = 0 THEN 'no_data'
            WHEN coalesce(n.new_days, 0) > 0 THEN 'appended' ELSE 'up_to_date' END AS status,
       coalesce(n.new_days, 0)::BIGINT AS new_days
FROM c LEFT JOIN s USING (ts_code) LEFT JOIN n USING (ts_code)
"""

EXPORT_BARS_BY_CODE_SQL = f"""
SELECT code, count(*)::BIGINT AS rows_written, min(date) AS first_date, max(date) AS last_date
FROM ({CLEAN_BARS_SQL}) GROUP BY code
"""

TRADING_DAYS_SQL = f"SELECT {_YMD.format('cal_date')} AS date FROM trade_calendar WHERE is_open = 1"

VALIDATE_BARS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}), d AS ({TRADING_DAYS_SQL}),
s AS (SELECT code, min(date) AS first_date, max(date) AS last_date,
             count(*) FILTER (WHERE date NOT IN (SELECT date FROM d)) AS extra_days,
             count(*) FILTER (WHERE date IN (SELECT date FROM d)) AS on_open,
             sum((open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT
                 + (volume IS NULL)::INT + (amount IS NULL)::INT + (turnoverratio IS NULL)::INT) AS null_cells,
             count(*) AS clean
      FROM b GROUP BY code),
l AS (SELECT split_part(ts_code, '.', 1) AS code, count(*) AS landed FROM daily_bars GROUP BY 1)
SELECT s.code, s.first_date, s.last_date,
       ((SELECT count(*) FROM d WHERE d.date BETWEEN s.first_date AND s.last_date) - s.on_open)::BIGINT
         AS missing_days,
       s.extra_days::BIGINT AS extra_days, s.null_cells::BIGINT AS null_cells,
       (l.landed - s.clean)::BIGINT AS duplicate_landings
FROM s JOIN l USING (code)
"""

BUILD_UNIVERSE_SQL = f"""
WITH m AS (SELECT split_part(con_code, '.', 1) AS code, {_YMD.format('trade_date')} AS date, index_code
           FROM index_weights WHERE index_code IN ('CX300.IDX', 'CX050.IDX')),
u AS (SELECT code, min(date) AS first_seen, max(date) AS last_seen,
             bool_or(index_code = 'CX050.IDX') AS in_narrow FROM m GROUP BY code),
c AS (SELECT split_part(ts_code, '.', 1) AS code, bool_or(list_status = 'D') AS delisted
      FROM companies GROUP BY 1)
SELECT u.code, u.first_seen, u.last_seen, u.in_narrow, c.delisted FROM u LEFT JOIN c USING (code)
"""

MEMBERSHIP_PROFILE_SQL = f"""
SELECT index_code AS index_name, count(*)::BIGINT AS row_count,
       count(DISTINCT trade_date)::BIGINT AS snapshots,
       count(DISTINCT CASE WHEN {_YMD.format('trade_date')} < DATE '2020-01-01' THEN con_code END)::BIGINT
         AS members_before,
       count(*) FILTER (WHERE weight IS NULL)::BIGINT AS null_weights
FROM index_weights GROUP BY index_code
"""

FILL_SUSPENSIONS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}), d AS ({TRADING_DAYS_SQL}),
s AS (SELECT b.code, min(b.date) AS f, max(b.date) AS l, bool_or(c.list_status = 'D') AS gone
      FROM b LEFT JOIN companies c USING (ts_code) GROUP BY b.code),
g AS (SELECT s.code, d.date FROM s JOIN d
      ON d.date >= s.f AND d.date <= CASE WHEN s.gone THEN s.l ELSE (SELECT max(date) FROM d) END),
j AS (SELECT g.code, g.date, b.open, b.high, b.low, b.close, b.volume, b.code IS NULL AS filled,
             last_value(b.close IGNORE NULLS) OVER (PARTITION BY g.code ORDER BY g.date
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
      FROM g LEFT JOIN b ON b.code = g.code AND b.date = g.date)
SELECT code, date,
       CASE WHEN filled THEN carried ELSE open END AS open,
       CASE WHEN filled THEN carried ELSE high END AS high,
       CASE WHEN filled THEN carried ELSE low END AS low,
       CASE WHEN filled THEN carried ELSE close END AS close,
       CASE WHEN filled THEN 0 ELSE volume END::BIGINT AS volume, filled
FROM j
"""
