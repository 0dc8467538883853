"""Factor-table and model jobs: features, scaling, walk-forward fits and the monthly run.

Model jobs publish the model rows before fitting, so every fit reads a
written table (lineage cut, executors can be lost) instead of recomputing
the windows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.frames import by_code
from factorlake.operators import factors as fx
from factorlake.operators import features as ft
from factorlake.operators import fundamentals as fund
from factorlake.operators import models as md
from factorlake.operators import performance as perf
from factorlake.operators import selection as sel
from factorlake.operators.evaluation import grouped_auc, grouped_precision
from factorlake.plans.common import bars_of, publish, table_path, tables
from factorlake.plans.ingest_jobs import sentiment_of
from factorlake.plans.selection_jobs import candidates_of, holdings_of, snapshots_of
from factorlake.sources.benchmarks import BROAD_EQUAL_WEIGHT_INDEX, benchmark_returns
from factorlake.sources.companies import company_industry
from factorlake.sources.membership import member_ts_codes
from factorlake.sources.sinks import read_table
from factorlake.sources.statements import consolidate_statements

SELECT_MONTH = "2021-12-01"
FIRST_RUN_MONTH = "2019-01"


def factor_inputs(spark: SparkSession, root: str) -> tuple:
    """``bars, reports, sentiment, industry, members``: the inputs of the factor table."""
    t = tables(spark, root)
    reports = fund.fill_fundamentals(fund.statement_factors(consolidate_statements(t.report_dates, t.fin_statements)))
    return (bars_of(spark, root), reports, sentiment_of(spark, root), company_industry(t.companies),
            member_ts_codes(t.index_weights))


def factor_table_of(spark: SparkSession, root: str) -> DataFrame:
    """The labelled factor table of every stock ever in either index, unpublished."""
    return ft.factor_table(*factor_inputs(spark, root))


def build_factor_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the 51-column labelled daily factor table for all index members."""
    return publish(spark, factor_table_of(spark, root).sortWithinPartitions("code", "date"), "features", out)


def refresh_features(spark: SparkSession, root: str, stored_path: str, out: str | None = None) -> DataFrame:
    """Extend the latest version of the factor table at ``stored_path`` with the landed tables and publish it.

    The new version is written under ``out`` (default: ``stored_path``), so
    the previous version stays as the backup.
    """
    stored = read_table(spark, stored_path)
    refreshed = ft.refresh_factor_table(stored, *factor_inputs(spark, root))
    return publish(spark, refreshed.sortWithinPartitions("code", "date"), "features", out or stored_path)


def standardize_features(spark: SparkSession, root: str, to_date: bool = False) -> DataFrame:
    """The factor table scaled for modelling, with industry-relative ROE and rolling beta.

    With ``to_date`` each day is scaled only by what came before it and that day.
    """
    t = tables(spark, root)
    features = factor_table_of(spark, root)
    beta = fx.rolling_beta(bars_of(spark, root), benchmark_returns(t.index_bars, BROAD_EQUAL_WEIGHT_INDEX))
    return (ft.standardize_to_date if to_date else ft.standardize)(features, beta)


def model_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish the model rows (factors, label, target per clean bar) and return the written table."""
    t = tables(spark, root)
    rows = ft.model_rows(bars_of(spark, root), benchmark_returns(t.index_bars, BROAD_EQUAL_WEIGHT_INDEX))
    return publish(spark, rows, "model_rows")


def default_select_dt(spark: SparkSession, root: str, month: str = SELECT_MONTH):
    snaps = snapshots_of(spark, root)
    return snaps.where(F.col("month") == F.lit(month).cast("date")).select("select_dt").scalar()


def walk_forward_split(spark: SparkSession, root: str, first_month: str = FIRST_RUN_MONTH) -> DataFrame:
    """Per selection date, the sizes of the training, validation and test sets.

    Training and validation rows are the top- and bottom-class rows dated
    before the selection date, split 9 to 1 by a hash of code, date and seed
    (so a row keeps its side on every date); the test set is the date's
    cross-section.  Counts per date are reduced first and accumulated over
    the calendar-sized per-date table.
    """
    bars = bars_of(spark, root)
    labelled = fx.rank_labels(bars.select("code", "date", *fx.forward_return_columns(("close",))))
    per_day = labelled.groupBy("date").agg(
        F.count_if((F.col("label") != 0) & ~md.validation_flag()).alias("_t"),
        F.count_if((F.col("label") != 0) & md.validation_flag()).alias("_v"),
        F.count("*").alias("_all"))
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    cum = per_day.select("date", "_all",
                         F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("train_rows"),
                         F.coalesce(F.sum("_v").over(before), F.lit(0)).alias("valid_rows"))
    snaps = snapshots_of(spark, root, bars).where(F.col("month") >= F.lit(first_month + "-01").cast("date"))
    return (snaps.join(cum, snaps["select_dt"] == cum["date"], "left")
            .select("select_dt", F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
                    F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
                    F.coalesce("_all", F.lit(0)).cast("long").alias("test_rows")))


def _fit_and_score(spark: SparkSession, root: str, spec: md.ModelSpec, select_dt=None) -> DataFrame:
    rows = model_table(spark, root)
    select_dt = select_dt or default_select_dt(spark, root)
    model = md.fit(spec, md.labelled_before(rows, select_dt))
    return md.score(model, md.cross_section(rows, select_dt))


def _samples(spark: SparkSession, root: str, select_dt=None) -> DataFrame:
    """The rows of one boosted fit, for one selection date."""
    rows = model_table(spark, root)
    select_dt = select_dt or default_select_dt(spark, root)
    return md.fit_samples(rows, spark.range(1).select(F.lit(select_dt).cast("date").alias("select_dt")))


def _boosted_cross_section(spark: SparkSession, root: str, how: md.Boosting, select_dt) -> DataFrame:
    return md.boosted_scores(_samples(spark, root, select_dt), how).where("part = 'test'").select("code", "date", "prob")


def fit_boosted(spark: SparkSession, root: str, select_dt=None) -> DataFrame:
    """Probability of a positive forward open return from boosted trees, on one selection date."""
    return _boosted_cross_section(spark, root, md.BOOSTED, select_dt)


def fit_subsampled_boosted(spark: SparkSession, root: str, select_dt=None) -> DataFrame:
    """The same from boosted trees with row and feature subsampling."""
    return _boosted_cross_section(spark, root, md.SUBSAMPLED_BOOSTED, select_dt)


def fit_logistic(spark: SparkSession, root: str, select_dt=None) -> DataFrame:
    """The same from L2-penalised logistic regression on unscaled inputs."""
    return _fit_and_score(spark, root, md.LOGISTIC, select_dt)


def fit_forest(spark: SparkSession, root: str, select_dt=None) -> DataFrame:
    """The same from a random forest."""
    rows = model_table(spark, root)
    select_dt = select_dt or default_select_dt(spark, root)
    return md.forest_scores(md.labelled_before(rows, select_dt), md.cross_section(rows, select_dt))


DEPTHS = (6, 8, 10, 12, 14)


def search_depth(spark: SparkSession, root: str, select_dt=None, depths=DEPTHS) -> DataFrame:
    """Validation AUC of the boosted model per tree depth; the best (smallest on ties) is chosen.

    All depths use the quicker rate of the monthly fits, so that only depth differs.
    """
    samples = publish(spark, _samples(spark, root, select_dt), "depth_samples")
    scored = _union([md.boosted_scores(samples, replace(md.MONTHLY_BOOSTED, depth=depth)).where("part = 'valid'").select(
        F.lit(depth).alias("depth"), "prob", (F.col("target") > 0).alias("t")) for depth in depths])
    best = Window.orderBy(F.col("auc").desc(), F.col("depth"))
    return grouped_auc(scored, "depth", "prob", "t").select(
        F.col("depth").cast("int"), "auc", (F.row_number().over(best) == 1).alias("chosen"))


def feature_importance(spark: SparkSession, root: str, select_dt=None) -> DataFrame:
    """Model inputs ranked by their importance in the fitted boosted trees."""
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int")
    return md.boosted_importance(_samples(spark, root, select_dt)).select(
        "feature", "importance", rank.alias("rank"))


def all_factor_rows(spark: SparkSession, root: str, features: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """The published model rows of the whole scaled factor table, and the names of its 45 factors.

    ``known_on`` is the date of the last bar that a row's target looks at; it
    is NULL while that bar is still to come.
    """
    t = tables(spark, root)
    features = factor_table_of(spark, root) if features is None else features
    beta = fx.rolling_beta(bars_of(spark, root), benchmark_returns(t.index_bars, BROAD_EQUAL_WEIGHT_INDEX))
    scaled = ft.standardize(features, beta)
    factors = [c for c in scaled.columns if c not in ("code", "date", "label", *ft.TARGETS)]
    rows = scaled.select(
        "code", "date", "label", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in factors],
        (F.col("returns_next1m_open") > 0).cast("double").alias("target"),
        F.lead("date", fx.FORWARD_ROWS).over(by_code()).alias("known_on"))
    return publish(spark, rows, "all_factor_rows"), factors


RUN_COLUMNS = ("remarks", "select_dt", "start_dt", "end_dt", *perf.METRIC_COLUMNS, "precision", "auc",
               "select_code", "prob")


def walk_forward_selection(spark: SparkSession, root: str, first_month: str = FIRST_RUN_MONTH,
                           n: int = sel.DEFAULT_PICKS, how: md.Boosting = md.MONTHLY_BOOSTED,
                           out: str | None = None) -> DataFrame:
    """The monthly walk-forward run: refit, score, pick, evaluate and rotate per strategy.

    The rows of all 45 factors are published once.  Each period has a fit of
    its own, on rows whose targets were known before its selection date; the
    fits run side by side, one task each.  Everything after them (candidates,
    picks, returns, the seven measures, validation precision and AUC, pool
    rotation) is one plan over all periods.  Publishes the performance and
    pool tables and returns the performance.
    """
    rows, factors = all_factor_rows(spark, root)
    bars = bars_of(spark, root)
    snaps = snapshots_of(spark, root, bars).where(F.col("month") >= F.lit(first_month + "-01").cast("date"))
    samples = md.fit_samples(rows, snaps.select("select_dt").distinct(), "known_on")
    fitted = publish(spark, md.boosted_scores(samples, how, factors), "run_scores")
    scored = fitted.where("part = 'test'").select("code", "select_dt", F.col("prob").alias("score"))
    validation = fitted.where("part = 'valid'").select("select_dt", "prob", (F.col("target") > 0).alias("t"))
    picks = sel.top_picks(candidates_of(spark, root, scored, snaps), snaps, n)
    report = perf.performance_report(picks, holdings_of(spark, root, picks, bars))
    quality = grouped_auc(validation, "select_dt", "prob", "t").select("select_dt", "auc").join(
        grouped_precision(validation, "select_dt", "prob", "t"), "select_dt", "full")
    run = report.join(quality, "select_dt", "left").select(
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in ("precision", "auc") else c for c in RUN_COLUMNS])
    publish(spark, sel.rotate_pools(picks), "run_pools", None if out is None else out.rstrip("/") + "_pools")
    return publish(spark, run, "run_performance", out)


def monthly_rebalance(spark: SparkSession, root: str, features_path: str, pools_path: str,
                      n: int = sel.DEFAULT_PICKS, how: md.Boosting = md.BOOSTED, backup: str | None = None) -> DataFrame:
    """The live monthly run: what each strategy buys, sells and keeps on the latest selection date.

    Brings the factor table at ``features_path`` up to date, fits on all of
    its factors, scores the date's cross-section and applies one rotation
    step to the pools at ``pools_path``.  The new pools are appended there
    with a backup copy, unless the date is already stored.  ``prob`` and
    ``score_rank`` are NULL for held codes that may no longer be picked.
    """
    rows, factors = all_factor_rows(spark, root, refresh_features(spark, root, features_path))
    snaps = snapshots_of(spark, root)
    latest = snaps.where(F.col("select_dt") == F.lit(snaps.select(F.max("select_dt")).scalar()))
    fitted = md.boosted_scores(md.fit_samples(rows, latest.select("select_dt"), "known_on"), how, factors)
    scores = fitted.where("part = 'test'").select("code", "select_dt", F.col("prob").alias("score"))
    candidates = publish(spark, candidates_of(spark, root, scores, latest), "month_candidates")
    day = latest.select("select_dt").first()[0]
    stored = read_table(spark, pools_path)
    pools = sel.advance_pools(stored, sel.top_picks(candidates, latest, n))
    if stored.where(F.col("select_dt") == F.lit(day)).isEmpty():
        pools = publish(spark, pools, "pools", pools_path, backup or table_path(spark, "pools_backup"))
    held = pools.where(F.col("select_dt") < F.lit(day)).groupBy("remarks").agg(
        F.max_by("select_code", "select_dt").alias("old"))
    none = F.array().cast("array<string>")
    both = pools.where(F.col("select_dt") == F.lit(day)).join(held, "remarks", "left").select(
        "remarks", "select_dt", F.col("select_code").alias("new"), F.coalesce("old", none).alias("old"))
    rank = F.row_number().over(Window.partitionBy("remarks").orderBy(F.col("score").desc(), "code"))
    ranked = candidates.select("remarks", "code", F.col("score").alias("prob"), rank.cast("int").alias("score_rank"))
    return both.select("*", F.explode(F.array_union("old", "new")).alias("code")).select(
        "remarks", "select_dt", "code", F.when(~F.array_contains("new", F.col("code")), "sell")
        .when(~F.array_contains("old", F.col("code")), "buy").otherwise("keep").alias("action")).join(
        ranked, ["remarks", "code"], "left").select("remarks", "select_dt", "code", "action", "prob", "score_rank")


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
