"""Per-stock window frames.

Frames count a stock's own rows (suspended days are not rows).  A *full*
statistic is NULL unless every one of the ``n`` rows of its frame holds a
value, so warm-up rows never report a statistic of a shorter window.

Spark re-aggregates a sliding frame for every row, so a statistic over the
last ``n`` rows costs ``rows * n``.  For long frames the sums of a value are
instead kept as running totals (one pass, constant work per row) and a
frame's statistic is the difference of two totals ``n`` rows apart; see
:func:`with_running_sums`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def by_code(partition: str = "code", order: str = "date") -> WindowSpec:
    """Each stock's rows in date order."""
    return Window.partitionBy(partition).orderBy(order)


def trailing(n: int, window: WindowSpec | None = None) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return (window or by_code()).rowsBetween(1 - n, 0)


def running(window: WindowSpec | None = None) -> WindowSpec:
    """All rows up to and including the current one."""
    return (window or by_code()).rowsBetween(Window.unboundedPreceding, 0)


def _full(stat: Column, value: Column, n: int, window: WindowSpec | None) -> Column:
    frame = trailing(n, window)
    return F.when(F.count(value).over(frame) == n, stat.over(frame))


def full_avg(value: Column, n: int, window: WindowSpec | None = None) -> Column:
    """Mean over the last ``n`` rows, NULL unless all ``n`` values exist."""
    return _full(F.avg(value), value, n, window)


def full_stddev_pop(value: Column, n: int, window: WindowSpec | None = None) -> Column:
    """Population standard deviation over the last ``n`` rows, NULL unless all exist."""
    return _full(F.stddev_pop(value), value, n, window)


def full_stddev_samp(value: Column, n: int, window: WindowSpec | None = None) -> Column:
    """Sample standard deviation over the last ``n`` rows, NULL unless all exist."""
    return _full(F.stddev_samp(value), value, n, window)


def _names(name: str) -> tuple[str, str, str]:
    return f"_n_{name}", f"_s_{name}", f"_q_{name}"


def _back(rows: int) -> str:
    """Column of the totals that stood ``rows`` rows back."""
    return f"_back_{rows}"


def with_running_sums(df: DataFrame, values: dict, back: Iterable[int], window: WindowSpec | None = None) -> DataFrame:
    """Add running count, sum and sum of squares of each named value, per stock in date order.

    ``values`` maps a short name to a column.  The totals feed
    :func:`frame_count`, :func:`full_avg_of` and :func:`full_stddev_pop_of`,
    for frames that begin or end one of ``back`` rows ago: each row gets all
    totals of such an earlier row at once, looked up a single time.
    """
    frame = running(window)
    cols = []
    for name, value in values.items():
        n, s, q = _names(name)
        cols += [F.count(value).over(frame).alias(n),
                 F.coalesce(F.sum(value).over(frame), F.lit(0.0)).alias(s),
                 F.coalesce(F.sum(value * value).over(frame), F.lit(0.0)).alias(q)]
    totals = F.struct(*[total for name in values for total in _names(name)])
    return df.select("*", *cols).select("*", *[F.lag(totals, n).over(window or by_code()).alias(_back(n)) for n in back])


def _between(total: str, lo: int, hi: int) -> Column:
    """Running ``total`` at ``lo`` rows back minus the total at ``hi`` rows back (``lo < hi``)."""
    upper = F.col(total) if lo == 0 else F.col(_back(lo))[total]
    return upper - F.coalesce(F.col(_back(hi))[total], F.lit(0))


def frame_count(name: str, first: int, last: int) -> Column:
    """Non-NULL values of ``name`` in the rows ``first`` to ``last`` back (``first >= last >= 0``)."""
    return _between(_names(name)[0], last, first + 1)


def full_avg_of(name: str, n: int) -> Column:
    """:func:`full_avg` from running totals."""
    count, total, _ = _names(name)
    return F.when(_between(count, 0, n) == n, _between(total, 0, n) / F.lit(float(n)))


def full_stddev_pop_of(name: str, n: int) -> Column:
    """:func:`full_stddev_pop` from running totals."""
    count, total, squares = _names(name)
    mean = _between(total, 0, n) / F.lit(float(n))
    var = _between(squares, 0, n) / F.lit(float(n)) - mean * mean
    return F.when(_between(count, 0, n) == n, F.sqrt(F.greatest(var, F.lit(0.0))))
