"""Checks of readings and answers, forecasts and notifications against plain Python over the same tables."""

import re
import unicodedata
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from time import monotonic

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from stationflow.operators.plausibility import faulty_readings
from stationflow.plans.enrichment import alert_levels
from tests.conftest import data_root


def _rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def _plain(text):
    return " ".join(unicodedata.normalize("NFC", text or "").lower().replace("’", "'").split())


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request):
    return str(Path(data_root()) / request.param)


def _named(text, names):
    spans = {(i, i + len(n)) for n in names for i in range(len(text)) if text.startswith(n, i)
             and not text[:i][-1:].isalnum() and not text[i + len(n):][:1].isalnum()}
    return {text[a:b] for a, b in spans if not any((c, d) != (a, b) and c <= a and b <= d for c, d in spans)}


def test_faulty_readings_of_a_city_that_reports_every_half_second(spark):
    # Readings made up for the test: 40,000 within six hours, two of them wrong.
    n, wrong = F.col("id"), {20_000: 55.0, 39_999: -40.0}
    value = F.coalesce(F.create_map(*[F.lit(x) for pair in wrong.items() for x in pair])[n.cast("int")], n % 7 + 10.0)
    readings = spark.range(40_000).select(F.lit("ultu").alias("city"), F.timestamp_micros(n * 500_000).alias("timestamp"), value.alias("temperature_c"))
    started = monotonic()
    found = faulty_readings(readings, measures=["temperature_c"]).orderBy("timestamp").collect()
    assert [tuple(r)[2:] for r in found] == [("temperature_c", v, 13.0, 2.0) for v in wrong.values()]
    assert monotonic() - started < 60


def _text(row):
    if row["content_blocks"] is not None:
        return " ".join(b["text"] or "" for b in row["content_blocks"] if b["type"] == "text")
    return row["content_text"] or ""


def _figures(text):
    for m in re.finditer(r"[0-9]+([.,][0-9]+)?", text):
        before = text[:m.start()]
        negative = before[-1:] in ("-", "−") and before != "" and not before[:-1][-1:].isalnum()
        yield Decimal(m[0].replace(",", ".")) * (-1 if negative else 1), len(m[1] or ".") - 1


def _unsupported(rows):
    last = max(rows, key=lambda r: r["turn"])
    given = [n for r in rows if r["turn"] < last["turn"] and r["role"] in ("tool", "user") for n, _ in _figures(_text(r))]
    stated = list(_figures(_text(last)))
    return ([float(n) for n, _ in stated],
            [float(n) for n, d in stated if not any(abs(n - g) * 2 <= Decimal(1).scaleb(-d) for g in given)])


def test_a_city_with_one_reading_gets_a_forecast(spark):
    from stationflow.operators.forecast import forecast_temperature
    at = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
    rows = [("A", at, 10.0), ("A", at + timedelta(days=40), 99.0), ("B", None, 5.0), (None, at, 5.0), ("C", at, float("nan"))]
    df = spark.createDataFrame(rows, "city string, timestamp timestamp, temperature_c double")
    found = forecast_temperature(df, "2026-03-30T00:00:00Z").collect()
    assert len(found) == 24 and {(r["city"], r["temperature_c"]) for r in found} == {("A", 10.0)}
    assert forecast_temperature(df.limit(0), "2026-03-30").collect() == []
