"""The daily delivery against reference SQL, and row differences on hand-made tables."""

import pytest

from factorlake.operators.delivery import changed_rows, panel_gaps, replaced
from factorlake.plans import delivery_jobs as dj
from factorlake.plans import market_jobs as mj
from factorlake.session import output_root
from factorlake.sources.sinks import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_delivery_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert assert_same(dj.daily_delivery(spark, folder), dj.DAILY_DELIVERY_SQL, folder, key=dj.PANEL_KEYS) > 0
    updated = read_table(spark, f"{output_root(spark)}/agent_panel").select(*mj.PANEL_COLUMNS)
    assert assert_same(updated, dj.AGENT_PANEL_SQL, folder, key=dj.PANEL_KEYS) > 0
    assert read_table(spark, f"{output_root(spark)}/agent_panel_gaps").where("missing_days <> 0").count() == 0


def test_only_real_differences_are_delivered(spark):
    schema = "code string, date date, close double, volume long"
    rows = "SELECT * FROM VALUES {} AS t(code, date, close, volume)"
    before = spark.sql(rows.format("('a', DATE'2022-01-03', 1D, 1L), ('b', DATE'2022-01-03', 3D, 1L), "
                                   "('c', DATE'2022-01-03', NULL, 1L), ('e', DATE'2022-01-03', NULL, 1L)")).to(
        spark.createDataFrame([], schema).schema)
    now = spark.sql(rows.format("('a', DATE'2022-01-03', 1.0000000000001D, 1L), ('b', DATE'2022-01-03', 3D, 2L), "
                                "('c', DATE'2022-01-03', NULL, 1L), ('d', DATE'2022-01-05', 1D, 1L), "
                                "('e', DATE'2022-01-03', 0D, 1L)")).to(before.schema)
    changes = changed_rows(now, before, ("code", "date"))
    assert {r.code: r.status for r in changes.collect()} == {"b": "changed", "d": "new", "e": "changed"}
    updated = replaced(before, changes, ("code", "date"))
    assert {(r.code, r.volume) for r in updated.collect()} == {("a", 1), ("b", 2), ("c", 1), ("d", 1), ("e", 1)}


def test_gaps_are_counted_per_stock(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2022-01-03', DATE'2022-01-07')) AS date, 1 AS is_open")
    rows = days.selectExpr("'a' AS code", "date", "CASE WHEN day(date) > 3 THEN 1D END AS close").where("day(date) <> 5")
    assert panel_gaps(rows, days).select("missing_days", "null_cells").first() == (1, 1)
