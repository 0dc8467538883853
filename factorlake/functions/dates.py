"""Date parsing for the text dates of the landed feeds.

A text of the right shape is cast, which is far quicker than parsing it by a format pattern.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def ymd_date(text: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; malformed text gives NULL."""
    c = _col(text).cast("string")
    return F.when(c.rlike(r"^\d{8}\z"), F.concat_ws("-", c.substr(1, 4), c.substr(5, 2), c.substr(7, 2)).try_cast("date"))


def iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; empty or impossible dates give NULL."""
    c = _col(text).cast("string")
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), c.try_cast("date"))
