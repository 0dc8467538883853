"""Readers and writers for file layouts kept outside the landed Parquet tables.

Per-stock bar CSVs carry the stock code only in their path, quarterly
statement CSVs carry kind and fiscal period only in theirs, and pool tables
keep lists and maps as text cells.  Each reader types these into the columns
the jobs use.  A bar or statement file is one stock's history or one quarter,
so a task parses it whole and files may order their columns as they like.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.sources.sinks import BY_CODE_COLUMNS
from factorlake.sources.statements import METRICS

# A bar file or its folder is named by code and exchange, such as 600012.SH.csv or code=600012.
_STOCK = r"/(?:[a-z]+=)?([0-9]{6})(?:\.([A-Z]+))?(?:\.csv|/[^/]*)$"
# A statement file or its folder is named by the fiscal period and lies in the folder of its kind.
_QUARTER = r"/([^/]+)/(?:[a-z]+=)?([0-9]{4})Q([1-4])(?:\.csv|/[^/]*)$"

_BAR_TYPES = {"volume": "bigint"}


def _day(text: F.Column) -> F.Column:
    """ISO (``yyyy-MM-dd``) or compact (``yyyyMMdd``) date text."""
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "yyyyMMdd"))


def _cells(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """``path`` and the named columns of all CSV files under ``folder`` as text, NULL where empty or absent."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in ((p.as_py(), c.as_buffer()) for b in batches for p, c in zip(*b.columns) if c.as_buffer()):
            names = csv.open_csv(pa.BufferReader(content)).schema.names
            table = csv.read_csv(
                pa.BufferReader(content), parse_options=csv.ParseOptions(newlines_in_values=True),
                convert_options=csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string()), null_values=[""],
                                                   strings_can_be_null=True, include_columns=columns,
                                                   include_missing_columns=True))
            table = table.add_column(0, "path", pa.array([path] * len(table), pa.string()))
            for batch in table.to_batches():
                yield batch.cast(pa.schema([(c, pa.string()) for c in ("path", *columns)]))
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.csv").load(folder).select("path", "content"))
    return files.mapInArrow(parse, ", ".join(f"{c} string" for c in ("path", *columns)))


def read_bar_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bars from per-stock CSV files or folders, matched by their header names.

    ``code`` and ``exchange`` (NULL where the name has none) come from each path.
    """
    path = F.col("path")
    return _cells(spark, folder, BY_CODE_COLUMNS).select(
        F.regexp_extract(path, _STOCK, 1).alias("code"), F.nullif(F.regexp_extract(path, _STOCK, 2), F.lit(""))
        .alias("exchange"), _day(F.col("date")).alias("date"),
        *[F.col(c).try_cast(_BAR_TYPES.get(c, "double")).alias(c) for c in BY_CODE_COLUMNS if c != "date"])


def read_statement_files(spark: SparkSession, root: str,
                         kinds=("profit", "operation", "growth", "debtpay", "cashflow")) -> DataFrame:
    """Statement items from ``{root}/{kind}/{year}Q{quarter}.csv`` files or folders, stacked like ``fin_statements``.

    Every cell stays the text it is (cleaning happens downstream); only empty cells are NULL.
    """
    path, metrics = F.col("path"), tuple(METRICS)
    kind, year, quarter = (F.regexp_extract(path, _QUARTER, k) for k in (1, 2, 3))
    return _cells(spark, root, ("code", *metrics)).select(
        kind.alias("kind"), year.try_cast("int").alias("year"), quarter.try_cast("int").alias("quarter"), "code",
        *metrics).where(F.col("kind").isin(*kinds))


POOL_SCHEMA = {"select_code": "array<string>", "prob": "map<string,double>"}


def write_pool_history(pools: DataFrame, path: str) -> None:
    """Write a pool or performance table as one CSV file, list and map cells as JSON text.

    A pool table has one row per strategy and month, so one file is small.
    Quotes inside cells are doubled, as spreadsheet tools expect.
    """
    cells = [F.to_json(c).alias(c) if c in POOL_SCHEMA else F.col(c) for c in pools.columns]
    (pools.select(*cells).coalesce(1).write.mode("errorifexists").option("header", True)
     .option("quote", '"').option("escape", '"').csv(path))


def read_pool_history(spark: SparkSession, path: str) -> DataFrame:
    """A pool or performance CSV with list and map cells typed back.

    Cells may be JSON or Python-style literals (single quotes); dates are
    ISO text; other cells are decimals.
    """
    raw = spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path)
    cols = []
    for c in raw.columns:
        if c in POOL_SCHEMA:
            cols.append(F.from_json(c, POOL_SCHEMA[c], {"allowSingleQuotes": "true"}).alias(c))
        elif c.endswith("_dt"):
            cols.append(_day(F.col(c)).alias(c))
        elif c == "remarks":
            cols.append(F.col(c))
        else:
            cols.append(F.col(c).try_cast("double").alias(c))
    return raw.select(*cols)
