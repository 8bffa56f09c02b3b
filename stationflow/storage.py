"""Where jobs write their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession, name: str = "stationflow") -> str:
    """A fresh folder for one run's tables, under the cluster's checkpoint folder.

    That folder is read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory).  Executors and driver must share it, so there is no local default.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        folder = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = folder.get() if folder.isDefined() else None
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
