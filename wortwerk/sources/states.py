"""Written tables that change in one step: each write goes to a folder of its own, which then becomes current."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class States:
    """Folders below ``path``, one per write, of which the last one marked as done holds the current state.

    Earlier folders stay for readers that still use them; delete them as your storage asks for.
    """

    MARK = "_DONE"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _files(self):
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def current(self) -> str | None:
        folder, files = self._files()
        if not files.exists(folder):
            return None
        names = sorted((s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory()), reverse=True)
        return next((f"{self.path}/{n}" for n in names if path_exists(self.spark, f"{self.path}/{n}/{self.MARK}")), None)

    def table(self, name: str, schema) -> DataFrame:
        """A table of the current state, empty before the first write."""
        folder = self.current()
        if folder and path_exists(self.spark, f"{folder}/{name}"):
            return self.spark.read.schema(schema).parquet(f"{folder}/{name}")
        return self.spark.createDataFrame([], schema)

    def new(self) -> str:
        current = self.current()
        number = int(current.rsplit("/", 1)[1].split("-")[0]) + 1 if current else 0
        return f"{self.path}/{number:012d}-{uuid.uuid4().hex[:8]}"

    def finish(self, folder: str) -> None:
        """Make a written folder the current state."""
        mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{self.MARK}")
        self._files()[1].create(mark).close()


class ChangeLog(States):
    """A table kept as the changes of each write, which readers add up, until a write of the whole table replaces them.

    So a write costs as much as its changes. One that stops half way isn't marked as done and counts for nothing.
    """

    WHOLE = "_WHOLE"

    def parts(self) -> list[str]:
        """The folders that make up the current table: the last whole one and the changes after it."""
        folder, files = self._files()
        if not files.exists(folder):
            return []
        found = []
        for name in sorted((s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory()), reverse=True):
            path = f"{self.path}/{name}"
            if path_exists(self.spark, f"{path}/{self.MARK}"):
                found.append(path)
                if path_exists(self.spark, f"{path}/{self.WHOLE}"):
                    break
        return found

    def table(self, name: str, schema) -> DataFrame:
        paths = [f"{part}/{name}" for part in self.parts() if path_exists(self.spark, f"{part}/{name}")]
        tables = [self.spark.read.schema(schema).parquet(path) for path in paths] or [self.spark.createDataFrame([], schema)]
        return reduce(DataFrame.unionByName, tables)

    def finish_whole(self, folder: str) -> None:
        """Make a folder that holds the whole table the start of the current one."""
        mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{self.WHOLE}")
        self._files()[1].create(mark).close()
        self.finish(folder)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` and read it back; readers see the old rows or the new ones, never both."""
    states = States(df.sparkSession, path)
    folder = states.new()
    df.write.partitionBy(*partition_by).parquet(f"{folder}/table")
    states.finish(folder)
    return states.table("table", df.schema).select(*df.columns)


def replace_tables(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write each named table below ``path`` and read it back."""
    return {name: replace_table(df, f"{path.rstrip('/')}/{name}") for name, df in tables.items()}
