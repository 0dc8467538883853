"""The company master and the blocked-code list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.functions.codes import exchange_of
from factorlake.functions.dates import ymd_date


def strip_blank(col: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks); NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(" \t\n\v\f\r"))


def company_master(companies: DataFrame) -> DataFrame:
    """Typed company master: codes, names, industry and listing state, one row per company."""
    return companies.select(
        F.col("symbol").alias("code"),
        exchange_of("ts_code").alias("exchange"),
        "name",
        strip_blank("fullname").alias("fullname"),
        "industry",
        "area",
        ymd_date("list_date").alias("list_date"),
        ymd_date("delist_date").alias("delist_date"),
        (F.col("list_status") == "D").alias("delisted"),
        (F.col("list_status") == "P").alias("paused"),
        F.coalesce(F.col("name").startswith("*ST"), F.lit(False)).alias("risk_warned"),
        "ts_code",
    )


def company_industry(companies: DataFrame) -> DataFrame:
    """``ts_code, industry`` for companies with a known industry."""
    return companies.where(F.col("industry").isNotNull()).select("ts_code", "industry")


def load_blacklist(blocked_codes: DataFrame) -> DataFrame:
    """``code, first_added``: distinct trimmed blocked codes and the earliest block date."""
    return (blocked_codes
            .select(strip_blank("code_field").alias("code"), ymd_date("added_on").alias("added_on"))
            .groupBy("code").agg(F.min("added_on").alias("first_added")))
