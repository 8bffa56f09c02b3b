"""Which station sent a reading, and which of its values can't be right."""

from __future__ import annotations

import unicodedata
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CHECKED_MEASURES = ("temperature_c", "apparent_temperature_c", "humidity_pct", "pressure_hpa")
#: The standard deviation of normally distributed values, in median absolute deviations.
DEVIATIONS = 1.4826
_HOUR = 3_600_000_000
_PLACE = ("city", "country", "latitude", "longitude")


@F.pandas_udf(StringType())
def plain_name(texts: pd.Series) -> pd.Series:
    """Names in NFC and lower case with single spaces and no blanks around them; without characters NULL."""
    return texts.map(lambda t: " ".join(unicodedata.normalize("NFC", t or "").lower().split()) or None).astype(object)


def identify_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """``(id, station_id, fits)``: for every reading the stations of the catalog that fit it.

    A station fits if it shares the city (however it is typed) or both coordinates, and differs in
    none of city, country, latitude and longitude that both have.  ``station_id`` is NULL unless
    exactly one fits.  Only the distinct places are compared, so a station that sends a third of
    all readings counts once.
    """
    places = readings.select(*_PLACE).distinct()
    known = places.select(*[F.col(c).alias(f"sent_{c}") for c in _PLACE], *_comparable())
    catalog = stations.select("station_id", *_comparable("station_"))
    agree = [F.coalesce(F.col(f"own_{c}") == F.col(f"station_own_{c}"), F.lit(True)) for c in _PLACE]
    by_city = known.join(catalog, F.col("own_city") == F.col("station_own_city"))
    by_position = known.join(catalog, (F.col("own_latitude") == F.col("station_own_latitude"))
                             & (F.col("own_longitude") == F.col("station_own_longitude")))
    sent = [f"sent_{c}" for c in _PLACE]
    found = (by_city.unionByName(by_position).where(agree[0] & agree[1] & agree[2] & agree[3])
             .groupBy(*sent).agg(F.count_distinct("station_id").alias("fits"), F.min("station_id").alias("station_id")))
    same = [readings[c].eqNullSafe(found[f"sent_{c}"]) for c in _PLACE]
    return readings.join(found, same, "left").select(
        readings["id"], F.when(F.col("fits") == 1, found["station_id"]).alias("station_id"),
        F.coalesce("fits", F.lit(0)).alias("fits"))


def _comparable(prefix: str = "") -> list[Column]:
    """The four values of a place, NULL where they are missing."""
    numbers = [F.nanvl(c, F.lit(None).cast("double")).alias(f"{prefix}own_{c}") for c in ("latitude", "longitude")]
    return [plain_name("city").alias(f"{prefix}own_city"), F.nullif("country", F.lit("")).alias(f"{prefix}own_country"), *numbers]


def faulty_readings(readings: DataFrame, measures: Sequence[str] = CHECKED_MEASURES, hours: int = 6, least: int = 5,
                    factor: float = 5.0) -> DataFrame:
    """Values far from what the same city measured at most ``hours`` earlier or later.

    ``usual`` is the median of these surroundings and ``spread`` the median distance from it.  A value
    with ``least`` or more values around it, itself included, is faulty if it is more than ``factor``
    standard deviations away, as estimated from the spread.  Replayed values count once; NULL, NaN and
    infinite ones don't.  Every city is cut into days, which also hold the hours around them, so that
    one busy city is spread over tasks.  Within a day the surroundings move along with the time and stay
    sorted, so a value costs about the same however many there are around it.
    """
    margin, day = hours * _HOUR, 24 * _HOUR
    at = F.unix_micros("timestamp")
    values = (readings.where("city IS NOT NULL AND timestamp IS NOT NULL")
              .select("city", at.alias("at"), F.explode(F.create_map(
                  *[x for m in measures for x in (F.lit(m), F.col(m).cast("double"))])).alias("measure", "value"))
              .where((F.abs("value") < float("inf"))).distinct())
    dealt = values.withColumn("day", F.explode(F.sequence(F.floor((F.col("at") - margin) / day), F.floor((F.col("at") + margin) / day))))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, ["city", "measure", "day"], least):
            times, numbers = rows["at"].to_numpy(), rows["value"].tolist()
            own = times // day == rows["day"].iat[0]
            found = [(i, usual, spread) for i, usual, spread in _surroundings(times, numbers, own, margin, least)
                     if abs(numbers[i] - usual) > factor * DEVIATIONS * spread]
            if found:
                places, usual, spread = zip(*found)
                yield rows.iloc[list(places)][["city", "at", "measure", "value"]].assign(usual=usual, spread=spread)

    judged = (dealt.repartition("city", "measure", "day").sortWithinPartitions("city", "measure", "day", "at")
              .mapInPandas(judge, "city string, at long, measure string, value double, usual double, spread double"))
    return judged.select("city", F.timestamp_micros("at").alias("timestamp"), "measure", "value", "usual", "spread")


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], least: int) -> Iterator[pd.DataFrame]:
    """The groups of at least ``least`` rows of batches that are sorted by ``keys``; a group may span batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        changed = np.zeros(len(batch), dtype=bool)
        for key in keys:
            column = batch[key].to_numpy()
            changed[1:] |= column[1:] != column[:-1]
            changed[0] |= bool(held) and column[0] != held[-1][key].iat[-1]
        starts = np.flatnonzero(changed)
        if len(starts) == 0:
            held.append(batch)
            continue
        first = pd.concat([*held, batch.iloc[:starts[0]]])
        if len(first) >= least:
            yield first
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start >= least:
                yield batch.iloc[start:end]
        held = [batch.iloc[starts[-1]:]]
    if sum(map(len, held)) >= least:
        yield pd.concat(held)


def _surroundings(times: np.ndarray, values: list[float], wanted: np.ndarray, margin: int, least: int) -> Iterator[tuple[int, float, float]]:
    """``(place, median, median distance from it)`` of the values within ``margin`` of each wanted one.

    ``times`` are sorted.  Values with fewer than ``least`` around them are left out.
    """
    begins, ends = np.searchsorted(times, times - margin), np.searchsorted(times, times + margin, "right")
    around: list[float] = []
    begin = end = 0
    for i in np.flatnonzero(wanted & (ends - begins >= least)).tolist():
        if begins[i] >= end:
            around, begin, end = [], begins[i], begins[i]
        for value in values[end:ends[i]]:
            insort(around, value)
        for value in values[begin:begins[i]]:
            del around[bisect_left(around, value)]
        begin, end = begins[i], ends[i]
        usual = (around[(len(around) - 1) // 2] + around[len(around) // 2]) / 2
        yield i, usual, _median_distance(around, usual)


def _median_distance(ordered: list[float], centre: float) -> float:
    """The median of the distances of sorted values from ``centre``, which lies among them."""
    n = len(ordered)
    nearest = (n + 1) // 2
    # The nearest values stand side by side: find where they begin.
    low, high = 0, n - nearest
    while low < high:
        middle = (low + high) // 2
        if centre - ordered[middle] > ordered[middle + nearest] - centre:
            low = middle + 1
        else:
            high = middle
    distance = max(abs(ordered[low] - centre), abs(ordered[low + nearest - 1] - centre))
    if n % 2:
        return distance
    beside = ordered[max(low - 1, 0):low] + ordered[low + nearest:low + nearest + 1]
    return (distance + min(abs(value - centre) for value in beside)) / 2
