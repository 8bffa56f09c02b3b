"""Weather API polls: request rows, fetching, and flattening responses into readings.

A poll asks the API for the current conditions of a chunk of stations in
catalog order; the response is a JSON array with one element per requested
station (a single-station request may come back as a bare object).  Element
``i`` belongs to station ``i`` of the request.  A response shorter than its
request loses the whole poll; extra elements are ignored.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.operators.ranking import rank_all
from stationflow.schemas import API_TO_READING, API_VARIABLES, RAW_COLUMNS

DEFAULT_CHUNK_SIZE = 19
REQUEST_TIMEOUT_S = 30

REASON_TIMEOUT = "timeout"
REASON_HTTP_ERROR = "http error"
REASON_UNPARSABLE = "unparsable body"
REASON_SHORT = "short response"

_CURRENT = T.StructType([
    T.StructField(name, T.IntegerType() if name == "weather_code" else T.DoubleType()) for name in API_VARIABLES
])
RESPONSE_SCHEMA = T.ArrayType(T.StructType([T.StructField("current", _CURRENT)]))

FETCH_SCHEMA = T.StructType([
    T.StructField("chunk", T.LongType()),
    T.StructField("station_ids", T.ArrayType(T.LongType())),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def api_requests(stations: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """One request row per chunk of ``chunk_size`` stations, in catalog order.

    Stations without coordinates are left out.  Each chunk is a bounded group
    (``chunk_size`` rows), so collecting it is safe at any catalog size.
    """
    located = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    ranked = rank_all(located.select("station_ord", "station_id", "latitude", "longitude"),
                      [F.col("station_ord").asc(), F.col("station_id").asc()])
    chunked = ranked.withColumn("chunk", ((F.col("rank") - 1) / F.lit(chunk_size)).cast("long"))
    grouped = chunked.groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("rank", "station_id", "latitude", "longitude"))).alias("s"))
    return grouped.select(
        "chunk",
        F.transform("s", lambda x: x["station_id"]).alias("station_ids"),
        F.array_join(F.transform("s", lambda x: _coordinate(x["latitude"])), ",").alias("latitude"),
        F.array_join(F.transform("s", lambda x: _coordinate(x["longitude"])), ",").alias("longitude"),
        F.lit(",".join(API_VARIABLES)).alias("current"),
        F.lit("auto").alias("timezone"),
    )


def _coordinate(degrees: Column) -> Column:
    """The shortest decimal text of a coordinate, without an exponent near zero."""
    plain = F.regexp_replace(degrees.cast("decimal(38,20)").cast("string"), "0+$", "")
    return F.when((F.abs(degrees) < 1e-3) & (degrees != 0), plain).otherwise(degrees.cast("string"))


Fetcher = Callable[[str, dict[str, str], float], tuple[int | None, str | None, str | None]]


def http_fetch(url: str, params: dict[str, str], timeout: float) -> tuple[int | None, str | None, str | None]:
    """GET ``url`` with ``params``: (status, body, error); a timeout gives status NULL."""
    full = url + "?" + urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return exc.code, body, f"HTTP {exc.code}"
    except TimeoutError as exc:
        return None, None, f"timeout: {exc}"
    except (urllib.error.URLError, OSError) as exc:
        return None, None, f"request failed: {exc}"


def fetch_responses(requests: DataFrame, base_url: str, fetcher: Fetcher = http_fetch,
                    timeout: float = REQUEST_TIMEOUT_S, tasks: int | None = None) -> DataFrame:
    """Fetch every request row on the executors and land status, body, fetch time and error.

    ``tasks`` requests run at a time (default: one per core).

    A failed request loses that chunk only.  Outside calls repeat if a task is
    retried, so write the result out before using it more than once.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                params = {"latitude": row.latitude, "longitude": row.longitude, "current": row.current,
                          "timezone": row.timezone}
                fetched_at = datetime.now(timezone.utc)
                start = time.monotonic()
                status, body, error = fetcher(base_url, params, timeout)
                if status is None and error is None and time.monotonic() - start >= timeout:
                    error = "timeout"
                out.append({"chunk": row.chunk, "station_ids": list(row.station_ids), "fetched_at": fetched_at,
                            "http_status": status, "body": body, "error": error})
            yield pd.DataFrame(out, columns=FETCH_SCHEMA.fieldNames())

    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(tasks, "chunk").mapInPandas(run, FETCH_SCHEMA)


def _reason(status: Column, error: Column, parsed: Column, wanted: Column) -> Column:
    return (F.when(status.isNull(), F.lit(REASON_TIMEOUT))
            .when((status != F.lit(200)) | error.isNotNull(), F.lit(REASON_HTTP_ERROR))
            .when(parsed.isNull(), F.lit(REASON_UNPARSABLE))
            .when(F.size(parsed) < wanted, F.lit(REASON_SHORT)))


def parse_response(body: Column, element: T.DataType | str) -> Column:
    """A response as an array of ``element``; NULL unless the body is exactly one JSON array or object.

    A lone object counts as an array of one.  The empty array behind the body shows where it ends.
    """
    lone = body.rlike(r"^\s*\{")
    array = F.when(lone, F.concat(F.lit("["), body, F.lit("]"))).otherwise(body)
    schema = f"array<array<{element if isinstance(element, str) else element.simpleString()}>>"
    both = F.from_json(F.concat(F.lit("["), array, F.lit(",[]]")), schema, {"allowSingleQuotes": "false"})
    whole = (F.size(both) == 2) & (F.size(F.try_element_at(both, F.lit(2))) == 0)
    return F.when(whole & (~lone | (F.size(both[0]) == 1)), both[0])


def classify_polls(polls: DataFrame) -> DataFrame:
    """Each distinct poll once, with its parsed response and the reason it is unusable (or NULL).

    Write the result out before using it more than once: it parses every response.
    """
    body = F.col("body")
    # Strings such as "NaN" are read as numbers.  The few responses with one are kept untyped as well.
    untyped = F.when(body.rlike(r'"[+-]?(NaN|INF|Infinity)"'), parse_response(body, "struct<current:variant>"))
    withp = polls.dropDuplicates(["poll_id"]).withColumns({"_resp": parse_response(body, RESPONSE_SCHEMA.elementType),
                                                           "_untyped": untyped})
    return withp.withColumn("reason", _reason(F.col("http_status"), F.col("error"), F.col("_resp"),
                                               F.size("station_ids")))


def requested_measures(classified: DataFrame) -> DataFrame:
    """One row per poll and requested position, with the poll's ``reason`` and the measures of its response."""
    rows = classified.select("poll_id", "fetched_at", "reason", "_resp", "_untyped",
                             F.posexplode("station_ids").alias("pos", "station_id"))
    element, untyped = (F.try_element_at(F.col(c), (F.col("pos") + F.lit(1)).cast("int"))["current"] for c in ("_resp", "_untyped"))

    def measure(name: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(untyped, f"$.{name}", "variant"))
        return F.when(untyped.isNotNull() & (kind == F.lit("STRING")), F.lit(None)).otherwise(element[name])

    measures = {API_TO_READING[v]: measure(v) for v in API_VARIABLES}
    return rows.select("poll_id", F.col("pos").cast("int").alias("pos"), "station_id",
                       F.col("fetched_at").alias("timestamp"), "reason",
                       *[m.alias(name) for name, m in measures.items()])


def flatten_polls(classified: DataFrame, stations: DataFrame) -> DataFrame:
    """One reading per usable poll and requested position, paired with the catalog station.

    Name, country and coordinates come from the catalog (NULL when the id is
    not in it); the fetch time is the timestamp of every row of the poll.
    """
    flat = requested_measures(classified.where(F.col("reason").isNull()))
    catalog = stations.select("station_id", "city", "country", "latitude", "longitude")
    joined = flat.join(catalog, "station_id", "left")
    return joined.select("poll_id", "pos", "station_id", "city", "country", "latitude", "longitude", "timestamp",
                         *[c for c in RAW_COLUMNS if c not in ("city", "country", "latitude", "longitude",
                                                              "timestamp")])


def unusable_polls(classified: DataFrame) -> DataFrame:
    """Polls that yield no readings, with ``poll_id`` and ``reason``."""
    return classified.where(F.col("reason").isNotNull()).select(
        F.col("poll_id").alias("source_id"), F.col("body").alias("raw"), "reason")
