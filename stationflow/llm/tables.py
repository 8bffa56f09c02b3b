"""Intermediate tables on shared storage and streaming over sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from stationflow.storage import work_root


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the cluster's shared checkpoint folder and read back.

    Later steps then start from the files, also after an executor is lost.
    """
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def brought_together(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with the rows of equal keys next to each other in one partition."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of two or more rows with equal keys, from batches in which such rows are adjacent.

    Only the group at the end of a batch is held back, so that memory stays near one batch and one group.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
        if held:
            new[0] = tuple(held[-1][keys].iloc[-1]) != tuple(batch[keys].iloc[0])
        starts = new.nonzero()[0]
        if not len(starts):
            held.append(batch)
            continue
        if held and starts[0] > 0:
            held.append(batch.iloc[:starts[0]])
        if sum(map(len, held)) > 1:
            yield pd.concat(held, ignore_index=True)
        for first, end in zip(starts[:-1], starts[1:]):
            if end - first > 1:
                yield batch.iloc[first:end]
        held = [batch.iloc[starts[-1]:]]
    if sum(map(len, held)) > 1:
        yield pd.concat(held, ignore_index=True)
