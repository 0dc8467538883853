"""Differences between two states of a keyed table, and their delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from factorlake.operators.panel import open_day_counts

TOLERANCE = 1e-9


def _same(new: Column, old: Column, is_double: bool) -> Column:
    equal = new.eqNullSafe(old)
    if not is_double:
        return equal
    near = F.abs(new - old) <= TOLERANCE * F.greatest(F.abs(new), F.abs(old))
    return equal | F.coalesce(near, F.lit(False))


def changed_rows(now: DataFrame, before: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows of ``now`` that ``before`` lacks (``status`` new) or holds with another value (changed).

    Two NULLs are equal, and so are doubles within a relative ``TOLERANCE``.
    """
    values = [c for c in now.columns if c not in keys]
    old = before.select(*keys, F.struct(*values).alias("_old"))
    doubles = {f.name for f in now.schema if isinstance(f.dataType, DoubleType)}
    same = F.lit(True)
    for c in values:
        same &= _same(F.col(c), F.col("_old")[c], c in doubles)
    status = F.when(F.col("_old").isNull(), "new").when(~same, "changed")
    return (now.join(old, list(keys), "left").select(*keys, status.alias("status"), *values)
            .where(F.col("status").isNotNull()))


def replaced(before: DataFrame, changes: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``before`` with the rows of ``changes`` added or put in place of those with the same key."""
    return before.join(changes.select(*keys), list(keys), "left_anti").unionByName(changes.select(*before.columns))


def panel_gaps(rows: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """``code, first_date, last_date, missing_days, null_cells`` of a daily table per stock.

    ``calendar_days`` has ``date, is_open`` for every calendar day.
    """
    cells = [c for c in rows.columns if c not in ("code", "date")]
    per_code = rows.groupBy("code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"),
        sum(F.count_if(F.col(c).isNull()) for c in cells).alias("null_cells"))
    counts = open_day_counts(calendar_days)
    first = F.broadcast(counts.select(F.col("date").alias("first_date"), (F.col("open_upto") - F.col("is_open")).alias("_a")))
    last = F.broadcast(counts.select(F.col("date").alias("last_date"), F.col("open_upto").alias("_b")))
    return per_code.join(first, "first_date", "left").join(last, "last_date", "left").select(
        "code", "first_date", "last_date", (F.col("_b") - F.col("_a") - F.col("days")).alias("missing_days"), "null_cells")
