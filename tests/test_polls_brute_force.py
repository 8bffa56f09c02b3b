"""Poll flattening and message encoding checked against plain Python."""

import json
import math
from pathlib import Path

import pyarrow.parquet as pq
from stationflow.plans import poll_jobs as PJ
from tests.conftest import data_root

VARS = {"temperature_2m": "temperature_c", "relative_humidity_2m": "humidity_pct",
        "apparent_temperature": "apparent_temperature_c", "precipitation": "precipitation_mm",
        "wind_speed_10m": "wind_speed_kmh", "wind_gusts_10m": "wind_gusts_kmh", "surface_pressure": "pressure_hpa"}


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _expected_readings(folder):
    stations = {r["station_id"]: r for r in pq.read_table(f"{folder}/stations.parquet").to_pylist()}
    seen, out = set(), {}
    for poll in pq.read_table(f"{folder}/polls.parquet").to_pylist():
        if poll["poll_id"] in seen:
            continue
        seen.add(poll["poll_id"])
        if poll["http_status"] != 200 or poll["error"] is not None or poll["body"] is None:
            continue
        try:
            body = json.loads(poll["body"])
        except ValueError:
            continue
        if isinstance(body, dict):
            body = [body]
        if not isinstance(body, list) or len(body) < len(poll["station_ids"]):
            continue
        for pos, sid in enumerate(poll["station_ids"]):
            element = body[pos] if isinstance(body[pos], dict) else {}
            current = element.get("current") if isinstance(element.get("current"), dict) else {}
            st = stations.get(sid, {})
            row = {"station_id": sid, "city": st.get("city"), "country": st.get("country"),
                   "latitude": st.get("latitude"), "longitude": st.get("longitude"),
                   "timestamp": poll["fetched_at"].replace(tzinfo=None)}
            for api, col in VARS.items():
                row[col] = _num(current.get(api))
            code = current.get("weather_code")
            row["weather_code"] = code if isinstance(code, int) and not isinstance(code, bool) else None
            out[(poll["poll_id"], pos)] = row
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_ingest_polls_matches_python(spark):
    for name in ("odd", "sf0.01"):
        folder = str(Path(data_root()) / name)
        want = _expected_readings(folder)
        got = {(r["poll_id"], r["pos"]): r.asDict() for r in PJ.ingest_polls(spark, folder).collect()}
        assert got.keys() == want.keys()
        bad = [(k, c) for k, row in want.items() for c, v in row.items() if not _same(got[k][c], v)]
        assert bad == []
