"""Current conditions: the last-arrived reading of every city.

The last reading to *arrive* wins (largest arrival id or ``seq``), even when it
is older by timestamp or carries NULL measures.  A city is its exact text:
case, blanks and Unicode form all count.  Rows with a NULL city are never
current.

Plan shape: rows are numbered per city from the newest, and Spark keeps only the
first of each city in every task before it shuffles them.  A city that holds a
third of all rows costs one row per task, and enrichment runs on one row per city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.enrich import enrich
from stationflow.schemas import CURRENT_COLUMNS


def latest_per_city(df: DataFrame, order_col: str = "id") -> DataFrame:
    """The row of ``df`` with the largest ``order_col`` of each non-NULL city."""
    newest_first = Window.partitionBy("city").orderBy(F.col(order_col).desc())
    return (df.where(F.col("city").isNotNull()).withColumn("_newest", F.row_number().over(newest_first))
            .where("_newest = 1").drop("_newest"))


def current_rows(readings: DataFrame, order_col: str = "id") -> DataFrame:
    """The current-conditions table (19 columns) derived from raw readings."""
    return enrich(latest_per_city(readings, order_col)).select(*CURRENT_COLUMNS)


def keyed_current_rows(df: DataFrame, order_col: str = "id") -> DataFrame:
    """Like :func:`current_rows`, keeping the arrival order as ``seq`` for later upserts."""
    latest = enrich(latest_per_city(df, order_col))
    return latest.select(*CURRENT_COLUMNS, F.col(order_col).cast("long").alias("seq"))
