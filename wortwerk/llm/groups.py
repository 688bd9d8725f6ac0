"""Links within groups of any size, and the connected components that links form."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortwerk.llm.tables import stored

BLOCK_ROWS = 1_000


def compare_in_blocks(rows: DataFrame, group: list[str], ident: str, columns: list[str],
                      compare: Callable[[pa.Table, np.ndarray], pa.RecordBatch | None], schema: str,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Apply ``compare`` to all pairs within each group, a block of pairs at a time.

    A group is dealt into parts of about ``block_rows`` rows, and each pair of parts is a block of its own, so a
    huge group spreads over many tasks. ``compare`` gets the block's rows with ``ident`` and ``columns``, and a
    matrix that is true for the pairs to compare here; over all blocks, each pair of a group comes up once.
    """
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("gr_size")).where("gr_size > 1")
    parts = F.ceil(F.col("gr_size") / block_rows)
    dealt = (rows.join(sizes, group)
             .withColumn("gr_parts", parts)
             .withColumn("gr_part", F.pmod(F.xxhash64(F.col(ident), F.lit(7)), F.col("gr_parts")))
             .withColumn("gr_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("gr_parts") - 1)))
             .withColumn("gr_low", F.least("gr_part", "gr_other")).withColumn("gr_high", F.greatest("gr_part", "gr_other"))
             .select(F.xxhash64(*group, "gr_low", "gr_high").alias("gr_block"),
                     (F.col("gr_part") == F.col("gr_low")).alias("gr_first"),
                     (F.col("gr_low") == F.col("gr_high")).alias("gr_inner"), ident, *columns))

    def blocks(batches: Iterator[pa.RecordBatch]):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            key = table.column("gr_block").to_numpy()
            edges = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1))
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                yield table.slice(start, stop - start)
            rest = table.slice(edges[-1])
        if rest is not None:
            yield rest

    def run(batches):
        for block in blocks(batches):
            if block.num_rows > 1:
                first = block.column("gr_first").to_numpy()
                pairs = (np.triu(np.ones((len(first),) * 2, bool), 1) if block.column("gr_inner")[0].as_py()
                         else np.logical_and.outer(first, ~first))
                if (found := compare(block, pairs)) is not None:
                    yield found

    return dealt.repartition("gr_block").sortWithinPartitions("gr_block").mapInArrow(run, schema)


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b): the smallest id that links reach.

    Alternates two steps until nothing changes: larger neighbours, then smaller ones, move to the smallest
    neighbour. Each step is a minimum per id and a join, and every round is stored, so neither long chains nor
    hubs gather in one task or in the plan.
    """
    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("m"))

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(least(both).withColumn("m", F.least("a", "m")), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        near = least(large)
        moved = large.join(near, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(moved.unionByName(near.withColumnRenamed("m", "b")).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
