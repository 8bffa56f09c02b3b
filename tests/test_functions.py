"""Rounding, conversion, condition text and alert rules, checked against plain Python."""

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions import weather as W
from stationflow.functions.rounding import round_half_even_exact, round_sig15_half_up


def _values(spark, values):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "x double")


def test_round_half_even_matches_python(spark):
    two_decimal = [i / 100 for i in range(-5000, 5001)]
    special = [0.05, 0.15, 0.25, 0.35, 2.675, -0.25, 1e-17, 123456.05, -40.0]
    values = two_decimal + special
    got = [r[0] for r in _values(spark, values).select(round_half_even_exact(F.col("x"))).collect()]
    assert got == [round(v, 1) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=50))
def test_round_half_even_property(spark, values):
    got = [r[0] for r in _values(spark, values).select(round_half_even_exact(F.col("x"))).collect()]
    assert got == [round(v, 1) for v in values]


def test_fahrenheit_and_mph_examples(spark):
    df = _values(spark, [-40.0, 0.0, 36.6, None, float("nan")])
    got = [r[0] for r in df.select(W.to_fahrenheit(F.col("x"))).collect()]
    assert got[:4] == [-40.0, 32.0, 97.9, None] and math.isnan(got[4])
    mph = [r[0] for r in _values(spark, [100.0, 50.0]).select(W.to_mph(F.col("x"))).collect()]
    assert mph == [round(100.0 * 0.621371, 1), round(50.0 * 0.621371, 1)]


def _sig15_reference(x, digits):
    return float(Decimal(f"{x:.15g}").quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_round_sig15_half_up(spark):
    values = [21.45, -0.05, 21.449999999999999, 0.15, 2.675, 1000.05, -12.25, 7.0]
    for digits in (1, 2):
        got = [r[0] for r in _values(spark, values).select(round_sig15_half_up(F.col("x"), digits)).collect()]
        assert got == [_sig15_reference(v, digits) for v in values]
    special = [r[0] for r in _values(spark, [None, float("nan")]).select(round_sig15_half_up(F.col("x"))).collect()]
    assert special[0] is None and math.isnan(special[1])


def test_every_code_and_unknown(spark):
    codes = list(W.WMO_DESCRIPTIONS) + [4, 10, 100, 255, -1, None]
    df = spark.createDataFrame([(c,) for c in codes], "c int")
    got = [r[0] for r in df.select(W.describe_weather(F.col("c"))).collect()]
    assert got == [W.WMO_DESCRIPTIONS.get(c, "Unknown") for c in codes]


def _level(t=None, w=None, p=None, code=None):
    def ok(x):
        return x is not None and not math.isnan(x)
    if (ok(t) and (t > 45 or t < -30)) or (ok(w) and w > 100) or code in (96, 99):
        return "severe"
    if (ok(t) and (t > 40 or t < -20)) or (ok(w) and w > 70) or (ok(p) and p > 10) or code == 95:
        return "warning"
    if (ok(t) and (t > 35 or t < -10)) or (ok(w) and w > 50) or (ok(p) and p > 5) or code in (65, 67, 75, 82, 86):
        return "advisory"
    return "normal"


def test_alert_levels_at_and_around_thresholds(spark):
    edges = [None, float("nan"), -30.0, -30.1, -20.0, -20.1, -10.0, -10.1, 35.0, 35.1, 40.0, 40.1, 45.0, 45.1]
    winds = [None, float("nan"), 50.0, 50.1, 70.0, 70.1, 100.0, 100.1]
    rains = [None, float("nan"), 5.0, 5.1, 10.0, 10.1]
    codes = [None, 0, 65, 95, 96, 99, 4]
    rows = [(t, None, None, None) for t in edges] + [(None, w, None, None) for w in winds] + \
           [(None, None, p, None) for p in rains] + [(None, None, None, c) for c in codes] + \
           [(36.0, 71.0, 11.0, 96), (float("nan"), float("nan"), float("nan"), None)]
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in ("t", "w", "p")] +
                          [T.StructField("c", T.IntegerType())])
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(W.alert_level(F.col("t"), F.col("w"), F.col("p"), F.col("c"))).collect()]
    assert got == [_level(*r) for r in rows]


def test_alert_message_format(spark):
    rows = [("Orvalle", 36.25, 51.0, 5.05, 65), (None, None, None, None, None), ("X", -12.0, None, None, 0),
            ("Y", 20.0, 10.0, 0.0, 99)]
    df = spark.createDataFrame(rows, "city string, t double, w double, p double, c int")
    lvl = W.alert_level(F.col("t"), F.col("w"), F.col("p"), F.col("c"))
    desc = W.describe_weather(F.col("c"))
    got = [r[0] for r in df.select(W.alert_message(F.col("city"), lvl, F.col("t"), F.col("w"), F.col("p"), desc))
           .collect()]
    assert got == [
        "Orvalle: ADVISORY - Heavy rain | Extreme heat (36.2°C) | High winds (51.0 km/h) | Heavy precipitation (5.0 mm)",
        "None: NORMAL - Unknown",
        "X: ADVISORY - Clear sky | Extreme cold (-12.0°C)",
        "Y: SEVERE - Thunderstorm with heavy hail",
    ]
