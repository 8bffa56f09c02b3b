"""Nearest-neighbour retrieval of examples (or named queries) for a table of questions.

Exact search: questions and references are cut into blocks of bounded size.  Every
block of questions meets every block of references in a task of its own, which
scores them with numpy, in doubles, and keeps the ``k`` best per question.  Both
sides stay distributed, however many references there are.

Approximate search, for large reference sets: an inverted-file index.  Spark ML's
k-means clusters the references; each question probes its few nearest clusters
through an equi-join on the cluster id, the true squared distances of those
candidates are computed, and a per-question ``row_number`` limit keeps the ``k`` best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values (rows x dimensions) of the references in a block, and of the k-means centres sent to every task.
BLOCK_VALUES = 4_000_000
CENTRE_VALUES = 50_000_000


def nearest(queries: DataFrame, refs: DataFrame, k: int, query_id: str = "question_id",
            query_vec: str = "embedding", ref_key: str = "example_id", ref_vec: str = "embedding",
            block_values: int = BLOCK_VALUES, block_queries: int = 10_000) -> DataFrame:
    """For every query with a vector, the ``k`` references of smallest squared distance.

    Ties go to the smaller reference key.  Returns ``query_id, rank, ref_key, distance``; a query gets
    fewer than ``k`` rows only when there are fewer references.
    """
    values = refs.agg(F.sum(F.size(ref_vec).cast("long"))).first()[0] or 0
    blocks = 1 + values // block_values
    parts = 1 + queries.count() // block_queries

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    asked = queries.where(F.col(query_vec).isNotNull()).select(
        F.col(query_id).alias("_query"), F.col(query_vec).alias("_vector"), F.pmod(F.xxhash64(query_id), F.lit(parts)).alias("_part"),
        every(blocks).alias("_block"))
    known = refs.where(F.col(ref_vec).isNotNull()).select(
        F.col(ref_key).alias("_key"), F.col(ref_vec).alias("_vector"), F.pmod(F.xxhash64(ref_key), F.lit(blocks)).alias("_block"),
        every(parts).alias("_part"))

    def score(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame({"_query": [], "_key": [], "distance": []})
        others = others.sort_values("_key")
        matrix, keys = np.array(others["_vector"].tolist(), float), others["_key"].to_numpy()
        best, distances = [], []
        for vector in some["_vector"]:
            difference = matrix - np.asarray(vector, float)
            distance = np.einsum("ij,ij->i", difference, difference)
            best.append(np.argsort(distance, kind="stable")[:k])
            distances.append(distance[best[-1]])
        return pd.DataFrame({"_query": some["_query"].repeat(len(best[0])).to_numpy(), "_key": keys[np.concatenate(best)],
                             "distance": np.concatenate(distances)})

    types = T.StructType([T.StructField("_query", queries.schema[query_id].dataType),
                          T.StructField("_key", refs.schema[ref_key].dataType), T.StructField("distance", T.DoubleType())])
    found = asked.groupBy("_part", "_block").cogroup(known.groupBy("_part", "_block")).applyInPandas(score, types)
    order = Window.partitionBy("_query").orderBy("distance", "_key")
    return (found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select(F.col("_query").alias(query_id), "rank", F.col("_key").alias(ref_key), "distance"))


def approx_nearest(queries: DataFrame, refs: DataFrame, k: int, query_id: str = "question_id",
                   query_vec: str = "embedding", ref_key: str = "example_id", ref_vec: str = "embedding",
                   n_clusters: int | None = None, n_probe: int = 3, seed: int = 17) -> DataFrame:
    """Approximate ``k`` nearest references per query with an inverted-file search.

    References are clustered with Spark ML's distributed k-means (``n_clusters``
    defaults to about the square root of their number, or fewer if their centres
    would be too large to send to every task).  Each query is sent to its
    ``n_probe`` nearest cluster centres and joined on the cluster id with the
    references of those clusters.  Candidate distances are then computed
    exactly in doubles, pairs are deduplicated and a per-query ``row_number``
    limit keeps the ``k`` best.  A query meets about ``n_probe / n_clusters``
    of the references instead of all of them.
    """
    r = refs.where(F.col(ref_vec).isNotNull()).select(
        F.col(ref_key).alias("_rkey"), F.col(ref_vec).alias("_rarr"),
        array_to_vector(F.col(ref_vec)).alias("features"))
    stats = r.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("_rarr")).alias("d")).first()
    n, d = stats["n"], stats["d"] or 0
    key_type = refs.schema[ref_key].dataType
    qid_type = queries.schema[query_id].dataType
    out_schema = T.StructType([
        T.StructField(query_id, qid_type), T.StructField("rank", T.IntegerType()),
        T.StructField(ref_key, key_type), T.StructField("distance", T.DoubleType()),
    ])
    if n == 0:
        return queries.sparkSession.createDataFrame([], out_schema)
    clusters = max(1, min(n, n_clusters or int(round(math.sqrt(n))), CENTRE_VALUES // max(d, 1)))
    model = KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="_cluster").fit(r)
    centres = np.array(model.clusterCenters(), dtype=np.float64)
    assigned = model.transform(r).select("_rkey", "_rarr", "_cluster")
    shipped = queries.sparkSession.sparkContext.broadcast(centres)
    probes = max(1, min(int(n_probe), len(centres)))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def nearest_clusters(vectors: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # The squared distances without the vector's own square, which is the same for all centres.
        cent = shipped.value
        squares = np.einsum("ij,ij->i", cent, cent)
        for batch in vectors:
            yield pd.Series([np.argsort(squares - 2 * (cent @ np.asarray(v, dtype=np.float64)), kind="stable")[:probes].astype(np.int32)
                             for v in batch], dtype=object)

    q = queries.where(F.col(query_vec).isNotNull()).select(
        F.col(query_id).alias("_qid"), F.col(query_vec).cast("array<float>").alias("_qarr"))
    pairs = q.withColumn("_cluster", F.explode(nearest_clusters("_qarr"))).join(assigned, "_cluster")
    sq = F.aggregate(
        F.zip_with("_qarr", "_rarr", lambda a, b: (a.cast("double") - b.cast("double")) *
                   (a.cast("double") - b.cast("double"))),
        F.lit(0.0), lambda acc, x: acc + x)
    exact = pairs.select("_qid", "_rkey", sq.alias("distance")).dropDuplicates(["_qid", "_rkey"])
    w = Window.partitionBy("_qid").orderBy(F.col("distance").asc(), F.col("_rkey").asc())
    ranked = exact.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(int(k)))
    return ranked.select(F.col("_qid").alias(query_id), "rank", F.col("_rkey").alias(ref_key), "distance")
