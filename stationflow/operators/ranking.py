"""Ordering helpers: database-style NULL order, top-k and distributed ranks.

Reports on the stored tables order NULL the way the original database does:
NULL is the largest value, so it heads a descending list and ends an
ascending one.  Spark already orders NaN above every number, which puts it
right after NULL in a descending list and right before NULL in an ascending
one.  Every ordering ends with a unique key so that limits are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.storage import work_root


def desc_db(col: str | Column) -> Column:
    """Descending with NULL first (NULL is the largest value)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.desc_nulls_first()


def asc_db(col: str | Column) -> Column:
    """Ascending with NULL last (NULL is the largest value)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.asc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a bounded top-k per task and a final merge
    of at most ``n`` rows per task; the rank is then computed over those ``n``
    rows only.
    """
    limited = df.orderBy(*order).limit(int(n))
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Attach a 1-based global rank to every row without a single-task window.

    Rows are range-partitioned by ``order`` and numbered within each range.  That result is
    written to shared storage once, because range bounds are sampled and differ between runs;
    both the rows and the number of rows before each range are then read from it.
    ``order`` must be a total order (end it with a unique key).
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    path = work_root(df.sparkSession, "ranked")
    local.write.parquet(path)
    local = df.sparkSession.read.schema(local.schema).parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_range", "_local", "_offset"))
