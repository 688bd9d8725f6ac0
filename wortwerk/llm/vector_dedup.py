"""Near copies among vectors by p-stable hashing and exact cosines.

Random projections of the normalised vectors, cut into steps, give each vector a bucket in several tables; vectors
that are close share a bucket in some table nearly always. Cosines within buckets link vectors, links form
components, and cosines within components count every vector's links. Equal vectors are compared once, with their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortwerk.llm.groups import compare_in_blocks, components
from wortwerk.llm.tables import small, stored
from wortwerk.llm.text_arrays import mix

LEAST_COSINE = 0.95
TABLES = 90        # two vectors at the least cosine share no bucket once in 4,000 cases
PROJECTIONS = 18   # per table
STEP = 2.0         # width of a projection's steps; two vectors at the least cosine lie 0.32 apart
SEED = 11


def _unit(column) -> np.ndarray:
    """Unit vectors from a column of packed doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, width, unit) of distinct ids with finite vectors that aren't zero, as packed unit vectors."""
    def pack(batches):
        for batch in batches:
            ids, widths, units = [], [], []
            for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
                if vec_id is None or not values.is_valid or values.values.null_count or not len(values.values):
                    continue
                x = values.values.to_numpy().astype(np.float64)
                size = np.linalg.norm(x / top) * top if np.isfinite(x).all() and (top := np.abs(x).max()) > 0 else 0
                if size > 0:
                    ids.append(vec_id)
                    widths.append(len(x))
                    units.append((x / size).tobytes())
            yield pa.record_batch({"vec_id": pa.array(ids, pa.int64()), "width": pa.array(widths, pa.int32()),
                                   "unit": pa.array(units, pa.binary())})

    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .mapInArrow(pack, "vec_id long, width int, unit binary"))


def _buckets(units: DataFrame) -> DataFrame:
    """(vec_id, width, bucket): one row per vector and table."""
    def hashed(batches):
        made = {}
        for batch in batches:
            width = batch.column("width").to_numpy()
            for size in np.unique(width):
                part = batch.filter(pa.array(width == size))
                if size not in made:
                    random = np.random.default_rng(SEED)
                    made[size] = random.normal(size=(size, TABLES * PROJECTIONS)), random.uniform(0, STEP, TABLES * PROJECTIONS)
                lines, shift = made[size]
                steps = np.floor((_unit(part.column("unit")) @ lines + shift) / STEP).astype(np.int64).astype(np.uint64)
                steps = steps.reshape(-1, TABLES, PROJECTIONS)
                bucket = np.tile(np.arange(TABLES, dtype=np.uint64), (len(steps), 1))
                for k in range(PROJECTIONS):
                    bucket = mix(bucket + steps[:, :, k] * np.uint64(0x9E3779B97F4A7C15))
                yield pa.record_batch({"vec_id": np.repeat(part.column("vec_id").to_numpy(), TABLES),
                                       "width": np.full(bucket.size, size, np.int32), "bucket": bucket.ravel().view(np.int64)})

    return units.mapInArrow(hashed, "vec_id long, width int, bucket long")


def _linked(block: pa.Table, pairs: np.ndarray) -> np.ndarray:
    unit = _unit(block.column("unit"))
    return pairs & (unit @ unit.T >= LEAST_COSINE)


def _link_stars(block: pa.Table, pairs: np.ndarray) -> pa.RecordBatch | None:
    """Links that connect what the block's pairs connect: each vector with the smallest one that it reaches."""
    linked = _linked(block, pairs)
    if not linked.any():
        return None
    ids = block.column("vec_id").to_numpy()
    a, b = np.nonzero(linked)
    least = ids.copy()
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        np.minimum.at(new, b, least[a])
        if (new == least).all():
            break
        least = new
    moved = least != ids
    return pa.record_batch({"a": ids[moved], "b": least[moved]})


def _count_links(block: pa.Table, pairs: np.ndarray) -> pa.RecordBatch | None:
    linked, copies = _linked(block, pairs), block.column("copies").to_numpy()
    return pa.record_batch({"vec_id": block.column("vec_id").to_numpy(), "n": copies @ linked + linked @ copies})


def link_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    Links join different ids whose cosine is at least 0.95, whatever else the rows hold. Vectors that are null,
    zero, or hold null or non-finite numbers have no links, and so have null ids; vectors of different widths never
    link. A repeated row counts once as a link and returns as often as it came. Every link reported is exact; one
    at the very threshold may be missed with a chance of 1 in 4,000, unless other links join its component.
    """
    usable = stored(_usable(vectors).dropDuplicates(["vec_id"]), "unit-vectors")
    units = stored(usable.groupBy("width", "unit").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    buckets = stored(_buckets(units.select("vec_id", "width", "unit")), "vector-buckets")
    shared = buckets.groupBy("width", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    near = buckets.join(shared, ["width", "bucket"], "left_semi").join(units.select("vec_id", "unit"), "vec_id")
    found = components(compare_in_blocks(near, ["width", "bucket"], "vec_id", ["unit"], _link_stars, "a long, b long"))
    found = stored(found.withColumnRenamed("id", "vec_id"), "vector-components")
    counts = (compare_in_blocks(found.join(units, "vec_id"), ["component"], "vec_id", ["unit", "copies"], _count_links, "vec_id long, n long")
              .groupBy("vec_id").agg(F.sum("n").alias("n")))
    linked = stored(units.join(found, "vec_id", "left").join(counts, "vec_id", "left").where("copies > 1 OR n > 0").select(
        F.md5("unit").alias("digest"), F.coalesce("component", "vec_id").alias("component"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n")), "linked-vectors")
    of = usable.select("vec_id", F.md5("unit").alias("digest")).join(small(linked), "digest").drop("digest")
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(of, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
