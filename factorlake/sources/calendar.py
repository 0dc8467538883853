"""The exchange trading calendar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.dates import ymd_date


def trading_days(calendar: DataFrame) -> DataFrame:
    """One row per open day: ``date``.  Its size is bounded by the calendar span."""
    return calendar.where(F.col("is_open") == 1).select(ymd_date("cal_date").alias("date")).distinct()
