"""Index membership snapshots.

A snapshot lists every member of an index on its date; a code absent from a
later snapshot has left the index.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.codes import six_digits
from factorlake.functions.dates import ymd_date


def load_membership(index_weights: DataFrame) -> DataFrame:
    """``index_name, date, code``: one row per distinct snapshot member.

    Weights play no part; exact duplicate rows count once.
    """
    return index_weights.select(
        F.col("index_code").alias("index_name"),
        ymd_date("trade_date").alias("date"),
        six_digits("con_code").alias("code"),
    ).distinct()


def member_ts_codes(index_weights: DataFrame) -> DataFrame:
    """Distinct ``ts_code`` values that ever appear in any snapshot."""
    return index_weights.select(F.col("con_code").alias("ts_code")).distinct()
