"""Report semantics on small made-up tables: arrival order, NULL/NaN order, empty tables."""

import math
from datetime import datetime

from stationflow.operators import reports as R
from stationflow.operators.current import current_rows
from stationflow.schemas import READINGS_SCHEMA

NAN = float("nan")


def _readings(spark, rows):
    # Made-up readings: (id, city, timestamp, temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, code)
    full = []
    for i, city, ts, t, h, p, w, code in rows:
        full.append((i, city, "XX", 1.0, 2.0, ts, t, h, None, p, w, None, 1000.0, code))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def test_last_arrival_wins_and_cities_are_exact_text(spark):
    rows = [
        (1, "Orvalle", datetime(2026, 3, 30, 12), 20.0, 50.0, 0.0, 10.0, 0),
        (5, "Orvalle", datetime(2026, 3, 1, 0), None, None, None, None, None),   # late, all NULL, arrives last
        (3, "Orvalle ", datetime(2026, 3, 30, 13), 25.0, 40.0, 0.0, 5.0, 0),
        (4, "", datetime(2026, 3, 30, 13), 10.0, 40.0, 0.0, 5.0, 0),
        (6, None, datetime(2026, 3, 30, 14), 50.0, 40.0, 0.0, 5.0, 0),
    ]
    cur = {r["city"]: r for r in current_rows(_readings(spark, rows)).collect()}
    assert set(cur) == {"Orvalle", "Orvalle ", ""}
    assert cur["Orvalle"]["temperature_c"] is None and cur["Orvalle"]["timestamp"] == datetime(2026, 3, 1)
    assert cur["Orvalle"]["alert_level"] == "normal" and cur["Orvalle"]["weather_description"] == "Unknown"


def test_null_and_nan_order_in_rankings(spark):
    rows = [
        (1, "A", None, 30.0, 1.0, 1.0, 1.0, 0), (2, "B", None, None, 2.0, 0.0, 2.0, 0),
        (3, "C", None, NAN, 3.0, NAN, 3.0, 0), (4, "D", None, 30.0, 4.0, None, 4.0, 0),
        (5, "E", None, -5.0, 5.0, 2.0, 5.0, 0),
    ]
    cur = current_rows(_readings(spark, rows))
    hot = [r["city"] for r in R.hottest_cities(cur).orderBy("rank").collect()]
    cold = [r["city"] for r in R.coldest_cities(cur).orderBy("rank").collect()]
    assert hot == ["B", "C", "A", "D", "E"]
    assert cold == ["E", "A", "D", "C", "B"]
    wet = [r["city"] for r in R.wettest_cities(cur).orderBy("rank").collect()]
    assert wet == ["C", "E", "A"]
    ranking = [r["city"] for r in R.temperature_ranking(cur).orderBy("rank").collect()]
    assert ranking == cold


def test_aggregates_on_empty_and_nan_tables(spark):
    empty = current_rows(_readings(spark, []))
    assert R.dashboard_kpis(empty, empty.selectExpr("CAST(NULL AS BIGINT) AS id", "*").limit(0),
                            "2026-03-31T00:00:00Z").count() == 0
    summary = R.summary_stats(empty).first()
    assert summary["nb_villes"] == 0 and summary["alertes"] is None
    assert R.global_stats(empty).first()["nb_alertes"] == 0
    cards = R.kpi_cards(R.dashboard_kpis(empty, empty.selectExpr("CAST(NULL AS BIGINT) AS id", "*").limit(0),
                                         "2026-03-31T00:00:00Z")).orderBy("position").collect()
    assert [(c["metric"], c["value"]) for c in cards] == [
        ("Cities Tracked", 0.0), ("Avg Temperature", None), ("Max Wind Speed", None), ("Active Alerts", 0.0),
        ("Data Points", 0.0)]
    nan_rows = [(1, "A", None, NAN, 1.0, 0.0, 3.0, 0), (2, "B", None, 10.0, 1.0, 0.0, NAN, 0)]
    stats = R.global_stats(current_rows(_readings(spark, nan_rows))).first()
    assert math.isnan(stats["temp_moyenne"]) and math.isnan(stats["temp_max"]) and math.isnan(stats["vent_moyen"])


def test_conditions_labels_follow_the_unit_switch(spark):
    rows = [(1, "A", datetime(2026, 3, 30, 12), 20.0, 50.0, 0.0, 10.0, 0)]
    cur = current_rows(_readings(spark, rows))
    metric = R.conditions_report(cur)
    imperial = R.conditions_report(cur, use_fahrenheit=True)
    assert metric.columns == ["City", "Country", "Condition", "Temp (°C)", "Feels Like (°C)", "Wind (km/h)",
                              "Gusts (km/h)", "Humidity (%)", "Precip (mm)", "Pressure (hPa)", "Alert"]
    assert imperial.columns == ["City", "Country", "Condition", "Temp (°F)", "Feels Like (°F)", "Wind (mph)",
                                "Gusts (mph)", "Humidity (%)", "Precip (mm)", "Pressure (hPa)", "Alert"]
    row = imperial.first()
    assert row["Temp (°F)"] == 68.0 and row["Wind (mph)"] == 6.2
    # Columns the input lacks are skipped rather than failing.
    assert R.conditions_report(cur.drop("country", "wind_gusts_mph"), True).columns[:2] == [
        "City", "Condition"]
