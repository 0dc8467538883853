"""Candidate filtering, top-k picks, beta baskets and holding-pool rotation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.sources.benchmarks import BROAD_EQUAL_WEIGHT_INDEX, BROAD_INDEX, NARROW_INDEX

# Strategies: name, index whose members are eligible, benchmark index.
STRATEGIES = (
    ("alpha_hs300", BROAD_INDEX, BROAD_EQUAL_WEIGHT_INDEX),
    ("alpha_sh50", NARROW_INDEX, NARROW_INDEX),
)
DEFAULT_PICKS = 7


def strategies(spark: SparkSession, rows=STRATEGIES) -> DataFrame:
    """``remarks, index_name, benchmark``: the strategy table."""
    return spark.createDataFrame(list(rows), "remarks string, index_name string, benchmark string")


def eligible_candidates(scores: DataFrame, members: DataFrame, blacklist: DataFrame,
                        strategy_table: DataFrame) -> DataFrame:
    """``remarks, select_dt, code, score``: scored members of each strategy's index, not blocked.

    ``scores`` has ``code, select_dt, score`` (no NULL scores); ``members``
    has ``index_name, select_dt, code``; ``blacklist`` has ``code``.  With a
    column ``first_added`` a code is blocked from that day on, else always.
    """
    blocked = scores["code"] == blacklist["code"]
    if "first_added" in blacklist.columns:
        blocked &= blacklist["first_added"] <= scores["select_dt"]
    eligible = (scores.join(blacklist, blocked, "left_anti").join(members, ["code", "select_dt"])
                .join(F.broadcast(strategy_table.select("remarks", "index_name")), "index_name"))
    return eligible.select("remarks", "select_dt", "code", "score")


def top_picks(candidates: DataFrame, periods: DataFrame, n: int = DEFAULT_PICKS) -> DataFrame:
    """``remarks, select_dt, start_dt, end_dt, select_code, prob`` per strategy and period.

    ``select_code`` holds the ``n`` best scores, best first, ties by code;
    ``prob`` maps every candidate to its score.  A group holds one index's
    candidates on one date, so its size is bounded by the index size.
    Periods without candidates are omitted.
    """
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("k"), F.col("code").alias("code"))))
    grouped = candidates.groupBy("remarks", "select_dt").agg(
        ranked.alias("_r"),
        F.map_from_entries(F.collect_list(F.struct("code", "score"))).alias("prob"))
    picked = grouped.select("remarks", "select_dt",
                            F.transform(F.slice("_r", 1, n), lambda s: s["code"]).alias("select_code"), "prob")
    return picked.join(F.broadcast(periods.select("select_dt", "start_dt", "end_dt")), "select_dt").select(
        "remarks", "select_dt", "start_dt", "end_dt", "select_code", "prob")


def beta_buckets(scored: DataFrame, n: int = 20, groups: int = 5, cut: float = 0.5) -> DataFrame:
    """``date, basket, position, code, beta, score``: five baskets of confident positive-beta stocks.

    Per date, keep ``score > cut`` and ``beta > 0`` and order by beta
    (ties by code).  With ``T`` rows, 0-based positions and
    ``s = round(T / 5)`` (half to even):

    * ``s > n``: basket ``i`` is the ``n`` best scores among positions ``[i*s, (i+1)*s)``;
    * ``s = n``: basket ``i`` is positions ``[i*n, (i+1)*n)``;
    * ``s < n``: baskets 0-3 are positions ``[i*s, (i+2)*s + n - 2*round(T/6))`` and
      basket 4 is the last ``n``.  These baskets overlap.

    Work per date is a window over that day's cross-section.
    """
    day = Window.partitionBy("date")
    kept = scored.where((F.col("score") > cut) & (F.col("beta") > 0))
    pos = kept.select("date", "code", "beta", "score",
                      (F.row_number().over(day.orderBy("beta", "code")) - 1).alias("pos"),
                      F.count(F.lit(1)).over(day).alias("T"))
    s = F.bround(F.col("T") / groups, 0).cast("int")
    six = F.bround(F.col("T") / (groups + 1), 0).cast("int")
    per = pos.select("*", s.alias("s"), six.alias("s6"),
                     F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("basket"))
    i = F.col("basket")
    wide = F.col("s") > n
    equal = F.col("s") == n
    start = F.when(wide, i * F.col("s")).when(equal, i * n).otherwise(
        F.when(i < groups - 1, i * F.col("s")).otherwise(F.greatest(F.col("T") - n, F.lit(0))))
    stop = F.when(wide, (i + 1) * F.col("s")).when(equal, (i + 1) * n).otherwise(
        F.when(i < groups - 1, (i + 2) * F.col("s") + n - 2 * F.col("s6")).otherwise(F.col("T")))
    inside = per.where((F.col("pos") >= start) & (F.col("pos") < stop))
    basket = Window.partitionBy("date", "basket")
    by_score = F.row_number().over(basket.orderBy(F.col("score").desc(), "code"))
    by_pos = F.row_number().over(basket.orderBy("pos"))
    ranked = inside.select("date", "basket", "code", "beta", "score", "s",
                           F.when(F.col("s") > n, by_score).otherwise(by_pos).alias("position"))
    return ranked.where((F.col("s") <= n) | (F.col("position") <= n)).select(
        "date", "basket", "position", "code", "beta", "score")


def rotation_step(pool: Column, top: Column, prob: Column) -> Column:
    """One month of pool rotation as a column expression.

    Exit candidates are held codes not in this period's top list ``top``; a
    candidate's score is ``prob[code]``, or 1 when it has none (suspended,
    blocked or dropped from the index).  The lowest-scored candidate leaves
    (the earliest held on ties) and the best top-list code not already held
    joins at the end.  With no candidate or no newcomer the pool is
    unchanged.  A NULL ``pool`` starts from ``top``.
    """
    candidates = F.filter(pool, lambda c: ~F.array_contains(top, c))
    scores = F.transform(candidates, lambda c: F.coalesce(F.try_element_at(prob, c), F.lit(1.0)))
    victim = F.try_element_at(candidates, F.array_position(scores, F.array_min(scores)).cast("int"))
    remaining = F.array_remove(pool, victim)
    newcomer = F.try_element_at(F.filter(top, lambda c: ~F.array_contains(remaining, c)), F.lit(1))
    rotated = F.when((F.size(candidates) == 0) | newcomer.isNull(), pool).otherwise(
        F.array_append(remaining, newcomer))
    return F.when(pool.isNull(), top).otherwise(rotated)


def _pool_periods(picks: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Picks with ``prob`` pruned to codes the strategy can hold.

    Only held codes are ever looked up, and every held code was picked in
    some period or held in the ``start`` pool, so the pruned map gives the
    same rotation while keeping the per-strategy fold small.
    """
    picked = picks.select("remarks", F.explode("select_code").alias("code"))
    if start is not None:
        picked = picked.unionByName(start.select("remarks", F.explode("pool").alias("code")))
    picked = picked.distinct()
    entries = picks.select("remarks", "select_dt", F.explode("prob").alias("code", "score"))
    kept = entries.join(picked, ["remarks", "code"], "left_semi").groupBy("remarks", "select_dt").agg(
        F.map_from_entries(F.collect_list(F.struct("code", "score"))).alias("held_prob"))
    return picks.join(kept, ["remarks", "select_dt"], "left").select(
        "remarks", "select_dt", "start_dt", "end_dt", "select_code",
        F.coalesce("held_prob", F.create_map().cast("map<string,double>")).alias("held_prob"))


def rotate_pools(picks: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """``remarks, select_dt, start_dt, end_dt, select_code``: the rotated pool of each period.

    Per strategy the periods are folded in ``select_dt`` order with
    :func:`rotation_step`; the first period's pool is its top list, or the
    step applied to ``start`` (``remarks, pool``) when given.  The fold sees
    one row per period with a map pruned to picked codes.
    """
    periods = _pool_periods(picks, start)
    def by_date(a, b):
        return F.when(a["select_dt"] < b["select_dt"], -1).when(a["select_dt"] > b["select_dt"], 1).otherwise(0)

    per = periods.groupBy("remarks").agg(F.array_sort(F.collect_list(F.struct(
        "select_dt", "start_dt", "end_dt", "select_code", "held_prob")), by_date).alias("ps"))
    if start is not None:
        per = per.join(start.select("remarks", "pool"), "remarks", "left")
    else:
        per = per.withColumn("pool", F.lit(None).cast("array<string>"))

    def merge(pools, p):
        current = F.when(F.size(pools) == 0, F.col("pool")).otherwise(F.try_element_at(pools, F.lit(-1)))
        return F.array_append(pools, rotation_step(current, p["select_code"], p["held_prob"]))

    zero = F.array().cast("array<array<string>>")
    folded = per.select("remarks", "ps", F.aggregate("ps", zero, merge).alias("pools"))
    zipped = folded.select("remarks", F.explode(F.arrays_zip("ps", "pools")).alias("z"))
    return zipped.select("remarks", "z.ps.select_dt", "z.ps.start_dt", "z.ps.end_dt",
                         F.col("z.pools").alias("select_code"))


def advance_pools(pools: DataFrame, picks: DataFrame) -> DataFrame:
    """Append one rotation step per strategy for selection dates not yet stored.

    The step starts from each strategy's latest stored pool; a date already
    stored changes nothing.  Returns the stored pools plus the new rows.
    """
    latest = pools.groupBy("remarks").agg(
        F.max_by("select_code", "select_dt").alias("pool"), F.max("select_dt").alias("_last"))
    new = picks.join(pools.select("remarks", "select_dt"), ["remarks", "select_dt"], "left_anti")
    new = new.join(latest, "remarks", "left").where(F.col("_last").isNull() | (F.col("select_dt") > F.col("_last")))
    stepped = rotate_pools(new.drop("pool", "_last"), start=latest.select("remarks", "pool"))
    return pools.select("remarks", "select_dt", "start_dt", "end_dt", "select_code").unionByName(stepped)
