"""The stored weather tables: partitioned Parquet tables of the session's catalog.

``current_weather`` (by ``batch_id``)
    What each batch changed: one row per city of the batch, with its arrival order.  Readers pick
    the newest row of every city.  :meth:`WeatherStore.compact_current` joins old batches.
``weather_history``, ``weather_alerts`` (by ``event_date``, ``batch_id``)
    Logs.  Retention takes expired days out of the table.
``quarantine`` (by ``batch_id``)
    Rejected input rows with a reason.

A batch overwrites only its own partitions, so replaying it replaces its output instead of adding rows
twice.  The tables are external: dropping a partition takes its rows out of the table at once but
leaves the files, which the owner of the folder may clear away.  With a persistent metastore, tables
and partitions outlive the session.  With an in-memory catalog, :meth:`WeatherStore.create_tables`
finds them in the folder again, expired days included until retention next runs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.current import latest_per_city
from stationflow.operators.timeutil import RETENTION_HOURS, cutoff as cutoff_of, ts_lit, utc_day
from stationflow.schemas import ALERT_COLUMNS, CURRENT_COLUMNS, HISTORY_COLUMNS

CURRENT = "current_weather"
HISTORY = "weather_history"
ALERTS = "weather_alerts"
QUARANTINE = "quarantine"

_CURRENT_TYPES = {"city": "string", "country": "string", "timestamp": "timestamp", "weather_code": "int",
                  "weather_description": "string", "alert_level": "string"}
_CURRENT_SCHEMA = ", ".join(f"`{name}` {_CURRENT_TYPES.get(name, 'double')}" for name in CURRENT_COLUMNS)
_TABLES = {
    CURRENT: (f"{_CURRENT_SCHEMA}, seq long", ["batch_id"]),
    HISTORY: (f"id long, {_CURRENT_SCHEMA}", ["event_date", "batch_id"]),
    ALERTS: ("id long, city string, `timestamp` timestamp, alert_level string, alert_message string", ["event_date", "batch_id"]),
    QUARANTINE: ("source_id long, raw string, reason string", ["batch_id"]),
}
_PARTITION_TYPES = {"event_date": "date", "batch_id": "long"}


def retained(rows: DataFrame, as_of, hours: int = RETENTION_HOURS) -> DataFrame:
    """Log rows that retention at ``as_of`` keeps: not older than ``hours``, or without a time."""
    return rows.where(F.col("timestamp").isNull() | (F.col("timestamp") >= ts_lit(cutoff_of(as_of, hours))))


class WeatherStore:
    """Current, history, alert and quarantine tables in one database, with their files below ``root``.

    The database is named after the last folder of ``root`` unless ``database`` is given.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or re.sub(r"\W", "_", "_".join(self.root.split("/")[-2:])).lower()

    def create_tables(self) -> None:
        """Create every table that the catalog doesn't have yet, with the rows that its folder already holds."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/database'")
        for table, (columns, partitions) in _TABLES.items():
            if self.spark.catalog.tableExists(self._name(table)):
                continue
            by = ", ".join(f"{p} {_PARTITION_TYPES[p]}" for p in partitions)
            # Overwriting replaces only partitions that get new rows.
            self.spark.sql(f"CREATE TABLE {self._name(table)} ({columns}, {by}) USING parquet "
                           f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(partitions)}) LOCATION '{self.root}/{table}'")
            if self._has_folder(table):
                self.spark.sql(f"MSCK REPAIR TABLE {self._name(table)}")

    def _has_folder(self, table: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _name(self, table: str) -> str:
        return f"`{self.database}`.{table}"

    def table(self, name: str) -> DataFrame:
        """A stored table with all its columns."""
        return self.spark.table(self._name(name))

    # -- reading --------------------------------------------------------------

    def current(self) -> DataFrame:
        """The newest row of every city."""
        return latest_per_city(self.table(CURRENT), "seq").select(*CURRENT_COLUMNS)

    def history(self) -> DataFrame:
        return self.table(HISTORY).select(*HISTORY_COLUMNS)

    def alerts(self) -> DataFrame:
        return self.table(ALERTS).select(*ALERT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.table(QUARANTINE)

    def register_views(self) -> None:
        """Expose the three tables to ``spark.sql`` under their table names."""
        self.current().createOrReplaceTempView(CURRENT)
        self.history().createOrReplaceTempView(HISTORY)
        self.alerts().createOrReplaceTempView(ALERTS)

    @contextmanager
    def cached_views(self) -> Iterator[None]:
        """The same views, computed once for many queries and held in as few partitions as their size needs."""
        held = {name: rows.hint("rebalance", key).sortWithinPartitions(key).persist() for name, rows, key in (
            (CURRENT, self.current(), "city"), (HISTORY, self.history(), "id"), (ALERTS, self.alerts(), "id"))}
        for name, rows in held.items():
            rows.createOrReplaceTempView(name)
        try:
            yield
        finally:
            self.register_views()
            for rows in held.values():
                rows.unpersist()

    # -- writing --------------------------------------------------------------

    def _partitions(self, table: str) -> list[dict[str, str]]:
        """The partitions of a table, from the catalog."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").toLocalIterator()
        return [dict(part.split("=", 1) for part in row[0].split("/")) for row in rows]

    def _next_batch(self, table: str) -> int:
        return 1 + max((int(p["batch_id"]) for p in self._partitions(table)), default=0)

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        """Replace what ``batch_id`` wrote before in the partitions that ``rows`` fall into."""
        (rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).select(*self.table(table).columns)
         .write.insertInto(self._name(table), overwrite=True))

    def _append(self, rows: DataFrame, table: str, batch_id: int | None, spread: bool) -> None:
        if batch_id is None:
            batch_id = self._next_batch(table)
            ids = rows.agg(F.min("id"), F.max("id")).first() if batch_id > 1 else (None, None)
            if ids[0] is not None:
                # Files are sorted by id, so only those that overlap the new ids are read.
                stored = self.table(table).where(F.col("id").between(*ids)).select("id")
                rows = rows.join(stored, "id", "left_anti")
        out = rows.withColumn("event_date", utc_day(F.col("timestamp")))
        if spread:
            # Balanced tasks that each cover few days, so files stay few and large;
            # the unique id splits even a day that holds a third of all rows.
            out = out.repartitionByRange("event_date", "id")
        self._write(out.sortWithinPartitions("event_date", "id"), table, batch_id)

    def append_history(self, enriched: DataFrame, batch_id: int | None, spread: bool = False) -> None:
        """Append enriched rows with a non-NULL city; ``id`` must already be set.

        A given ``batch_id`` replaces what that batch wrote before, as a replayed micro-batch
        must.  Without one, rows with an id that is already stored are skipped.
        """
        self._append(enriched.where(F.col("city").isNotNull()).select(*HISTORY_COLUMNS), HISTORY, batch_id, spread)

    def append_alerts(self, enriched: DataFrame, batch_id: int | None, spread: bool = False) -> None:
        """Append rows that are not normal and carry a message."""
        rows = enriched.where(
            F.col("city").isNotNull()
            & F.col("alert_level").isin("advisory", "warning", "severe")
            & (F.coalesce(F.col("alert_message"), F.lit("")) != F.lit(""))
        ).select(*ALERT_COLUMNS)
        self._append(rows, ALERTS, batch_id, spread)

    def upsert_current(self, batch_current: DataFrame, batch_id: int | None) -> None:
        """Store the cities of a batch; other cities stay as they are.

        ``batch_current`` carries the 19 current columns and ``seq``
        (see :func:`stationflow.operators.current.keyed_current_rows`).
        """
        self._write(batch_current, CURRENT, self._next_batch(CURRENT) if batch_id is None else batch_id)

    def compact_current(self) -> None:
        """Join all batches of the current table into the newest one, so that readers open fewer files."""
        batches = sorted(int(p["batch_id"]) for p in self._partitions(CURRENT))
        if len(batches) > 1:
            folder = f"{self.root}/compacted/{uuid.uuid4().hex[:12]}"
            latest_per_city(self.table(CURRENT), "seq").drop("batch_id").write.parquet(folder)
            self._move(CURRENT, f"batch_id={batches[-1]}", folder)
            self._drop(CURRENT, [f"batch_id={b}" for b in batches[:-1]])

    def apply_retention(self, as_of, hours: int = RETENTION_HOURS) -> None:
        """Take history and alert rows older than ``as_of - hours`` out of their tables.

        Expired days are dropped.  If the day of the cutoff has expired rows, its others are written
        to a new folder that takes the old one's place.
        """
        cut = cutoff_of(as_of, hours)
        for table in (HISTORY, ALERTS):
            dated = [(date.fromisoformat(p["event_date"]), p) for p in self._partitions(table) if not p["event_date"].startswith("__")]
            self._drop(table, [f"event_date='{day}', batch_id={p['batch_id']}" for day, p in dated if day < cut.date()])
            if any(day == cut.date() for day, _ in dated):
                self._trim_day(table, cut)

    def _trim_day(self, table: str, cut) -> None:
        day = cut.date().isoformat()
        rows = self.table(table).where(F.col("event_date") == F.lit(cut.date()))
        touched = [r[0] for r in rows.where(F.col("timestamp") < ts_lit(cut)).select("batch_id").distinct().collect()]
        if touched:
            folder = f"{self.root}/retained/{uuid.uuid4().hex[:12]}"
            kept = rows.where(F.col("batch_id").isin(touched) & (F.col("timestamp") >= ts_lit(cut))).drop("event_date")
            kept.write.partitionBy("batch_id").parquet(folder)
            left = {r[0] for r in kept.select("batch_id").distinct().collect()}
            for batch in left:
                self._move(table, f"event_date='{day}', batch_id={batch}", f"{folder}/batch_id={batch}")
            self._drop(table, [f"event_date='{day}', batch_id={b}" for b in touched if b not in left])

    def _move(self, table: str, partition: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._name(table)} PARTITION ({partition}) SET LOCATION '{folder}'")

    def _drop(self, table: str, partitions: list[str]) -> None:
        if partitions:
            dropped = ", ".join(f"PARTITION ({p})" for p in partitions)
            self.spark.sql(f"ALTER TABLE {self._name(table)} DROP IF EXISTS {dropped}")

    def write_quarantine(self, rejects: DataFrame, batch_id: int) -> None:
        """Rows set aside with ``source_id``, ``raw`` text and ``reason``."""
        self._write(rejects.select(F.col("source_id").cast("long"), F.col("raw").cast("string"), F.col("reason").cast("string")),
                    QUARANTINE, batch_id)
