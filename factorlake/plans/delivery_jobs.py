"""The daily run: what the latest landing day changes in the panel of the trading agent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.functions.codes import six_digits
from factorlake.functions.dates import ymd_date
from factorlake.operators.delivery import changed_rows, panel_gaps, replaced
from factorlake.operators.universe import UNIVERSE_INDICES
from factorlake.plans import ingest_jobs as ij
from factorlake.plans import market_jobs as mj
from factorlake.plans.common import publish, tables
from factorlake.session import new_run_dir
from factorlake.sources import sentiment as sent
from factorlake.sources.bars import clean_bars
from factorlake.sources.calendar import trading_days
from factorlake.sources.companies import company_industry
from factorlake.sources.sinks import write_by_code

PANEL_KEYS = ("code", "date")


def agent_panel(spark: SparkSession, root: str, before: dt.date | None = None) -> DataFrame:
    """The panel of the stocks of both indices that have an industry.

    With ``before``, as it stood ahead of that day: without the trading days,
    bars and news that came from then on.
    """
    t = tables(spark, root)
    landed, calendar, news = t.daily_bars, t.trade_calendar, t.news_events
    if before is not None:
        day = F.lit(before).cast("date")
        landed = landed.where(F.to_date("landed_at") < day)
        calendar = calendar.where(ymd_date("cal_date") < day)
        news = news.where(F.to_date("fetched_at") < day)
    moods = sent.daily_sentiment(sent.payload_code_totals(news, t.companies, t.index_weights))
    rows = mj.daily_panel(clean_bars(landed), trading_days(calendar), t.companies,
                          t.index_weights.where(F.col("index_code").isin(*UNIVERSE_INDICES)), moods)
    return rows.join(company_industry(t.companies).select(six_digits("ts_code").alias("code")), "code", "left_semi")


def daily_delivery(spark: SparkSession, root: str, stored: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """The panel rows that the latest landing day adds or changes.

    ``stored`` is the panel of the day before, by default built from what had
    landed by then.  The updated panel is published (``agent_panel``, or
    ``out``), written as one file set per stock with its twelve columns in
    fixed order, and checked: ``agent_panel_gaps`` counts the missing trading
    days and empty cells of each stock.
    """
    t = tables(spark, root)
    latest = t.daily_bars.select(F.max(F.to_date("landed_at"))).first()[0]
    stored = publish(spark, agent_panel(spark, root, before=latest), "stored_panel") if stored is None else stored
    changes = publish(spark, changed_rows(agent_panel(spark, root), stored, PANEL_KEYS), "panel_changes")
    panel = publish(spark, replaced(stored, changes, PANEL_KEYS), "agent_panel", out)
    write_by_code(panel, new_run_dir(spark, "agent_panel_by_code"), mj.PANEL_COLUMNS[1:])
    calendar = t.trade_calendar.select(ymd_date("cal_date").alias("date"), F.col("is_open").cast("int"))
    publish(spark, panel_gaps(panel, calendar), "agent_panel_gaps")
    return changes


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

AGENT_PANEL_SQL = f"""
SELECT f.code, f.date, f.open, f.high, f.low, f.close, f.volume, coalesce(s.grades, 0) AS mood, mkt_amount, stk_fluidity0,
       stk_fluidity1, mkt_volatility, ind_volatility
FROM ({ij.FILL_SUSPENSIONS_SQL}) f
JOIN ({ij.BUILD_UNIVERSE_SQL}) u ON u.code = f.code
JOIN (SELECT split_part(ts_code, '.', 1) AS code, industry FROM companies WHERE industry IS NOT NULL) c ON c.code = f.code
LEFT JOIN ({ij.LOAD_SENTIMENT_SQL}) s ON s.code = f.code AND s.date = f.date
LEFT JOIN ({mj.MARKET_LIQUIDITY_SQL}) l ON l.date = f.date
LEFT JOIN ({mj.MARKET_BREADTH_SQL}) m ON m.date = f.date
LEFT JOIN ({mj.INDUSTRY_BREADTH_SQL}) i ON i.date = f.date AND i.industry = c.industry
"""

_DAY = "(SELECT max(landed_at::DATE) FROM main.daily_bars)"
_VALUES = mj.PANEL_COLUMNS[2:]
_DIFFERS = " OR ".join(
    f"(n.{c} IS DISTINCT FROM o.{c} AND coalesce(abs(n.{c} - o.{c}) > 1e-9 * greatest(abs(n.{c}), abs(o.{c})), true))"
    for c in _VALUES)

DAILY_DELIVERY_SQL = f"""
WITH n AS MATERIALIZED ({AGENT_PANEL_SQL}),
o AS MATERIALIZED (
  WITH daily_bars AS (SELECT * FROM main.daily_bars WHERE landed_at::DATE < {_DAY}),
  trade_calendar AS (SELECT * FROM main.trade_calendar WHERE {ij._YMD.format('cal_date')} < {_DAY}),
  news_events AS (SELECT * FROM main.news_events WHERE fetched_at::DATE < {_DAY})
  {AGENT_PANEL_SQL})
SELECT n.code, n.date, CASE WHEN o.code IS NULL THEN 'new' ELSE 'changed' END AS status,
       {", ".join(f"n.{c}" for c in _VALUES)}
FROM n LEFT JOIN o ON o.code = n.code AND o.date = n.date
WHERE o.code IS NULL OR {_DIFFERS}
"""
