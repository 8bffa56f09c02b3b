"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Scans are lazy: Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def newest_timestamp(df: DataFrame, column: str = "timestamp") -> datetime | None:
    """Largest value of a timestamp column, as an aware UTC datetime (None if empty).

    Used as the default ``as_of`` of time-based jobs: "as of the newest data".
    Only one scalar comes back to the driver.
    """
    micros = df.agg(F.unix_micros(F.max(column)).alias("m")).first()["m"]
    if micros is None:
        return None
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)
