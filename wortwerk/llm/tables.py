"""Tables written on the way, which cut lineage and survive the loss of executors, and checked broadcasts."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortwerk.session import scratch_path

BROADCAST_ROWS = 100_000


class _Written(threading.local):
    """Folders that ``stored`` wrote inside calls of ``settled``, the innermost call last."""

    def __init__(self):
        self.folders: list[list[str]] = []


_written = _Written()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new folder below the shared checkpoint folder and read them back."""
    path = scratch_path(df.sparkSession, name)
    if _written.folders:
        _written.folders[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the rows that ``make`` returns, then delete the tables that it stored on the way."""
    _written.folders.append([])
    try:
        df = make()
        path = scratch_path(df.sparkSession, name)
        df.write.parquet(path)
    finally:
        on_the_way = _written.folders.pop()
    for folder in on_the_way:
        hpath = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
        hpath.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(hpath, True)
    if _written.folders:
        _written.folders[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has few rows; beyond that the join shuffles."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def same(left: DataFrame, right: DataFrame, *columns: str):
    """Join condition that also matches null with null."""
    condition = F.lit(True)
    for column in columns:
        condition = condition & left[column].eqNullSafe(right[column])
    return condition
