"""Near copies among documents by Order MinHash and banded alignment.

A document is its sequence of five-word shingles, each labelled with its occurrence number, so none repeats. A
sketch takes the three smallest shingles under one hash function and keeps their order in the text; documents
that share a sketch are candidates. Two documents are near copies if their shingle sequences align, within a band
around the diagonal, to at least 0.8 of what they hold together. Copies of one text count as one throughout.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortwerk.llm.groups import compare_in_blocks, components
from wortwerk.llm.tables import settled, small, stored
from wortwerk.llm.text_arrays import joined_bytes, letter_codes, mix, small_batches, word_spans

SHINGLE = 5
LEAST_SIMILARITY = 0.8
SKETCHES = 16      # two documents at the least similarity share none of them once in 80,000 cases
SMALLEST = 3       # shingles per sketch
BINS = 128         # of the shingle counts that bound an alignment from above
ROUNDING = 1e-6    # taken from a least number of common shingles, so that exactly the least similarity is reached
_STEP = np.uint64(0x9E3779B97F4A7C15)


def labelled_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all labelled shingles in reading order, the n + 1 offsets of the texts, and a 128-bit key per text.

    Words are compared without case and punctuation. A text of one to four words has one shingle; one without words
    has none, and its key is that of its characters.
    """
    raw, offsets = joined_bytes(texts)
    _, _, words, bounds = word_spans(raw, offsets, letter_codes())
    sizes = np.diff(bounds)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - bounds[:-1][doc]
    keys = np.zeros((len(sizes), 2), np.uint64)
    full = sizes > 0
    if len(words):
        for k in (0, 1):
            keys[full, k] = np.add.reduceat(mix(words + place.astype(np.uint64) * _STEP + np.uint64(k)), bounds[:-1][full])
    for row in np.flatnonzero(~full):
        digest = hashlib.blake2b(raw[offsets[row]:offsets[row + 1]].tobytes(), digest_size=16).digest()
        keys[row] = np.frombuffer(digest, np.uint64)

    count = np.where(full, np.maximum(sizes - SHINGLE + 1, 1), 0)
    at = np.flatnonzero(place < count[doc])
    end = bounds[1:][doc[at]]
    padded = np.concatenate((words, np.zeros(SHINGLE, np.uint64)))
    shingles = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        shingles = mix(shingles + np.where(at + k < end, padded[at + k], np.uint64(0)) + np.uint64(k))
    own = mix(shingles + doc[at].astype(np.uint64) * _STEP)
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), bool)
    new[1:] = own[order][1:] != own[order][:-1]
    first = np.flatnonzero(new)
    number = np.empty(len(own), np.uint64)
    number[order] = np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own))))
    return mix(shingles + number * _STEP), np.concatenate(([0], np.cumsum(count))), keys.view(np.int64)


def order_sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of sketches per text; texts without shingles get zeros."""
    sizes = np.diff(bounds)
    full = sizes > 0
    out = np.zeros((len(sizes), SKETCHES), np.uint64)
    starts, sizes = bounds[:-1][full], sizes[full]
    factors = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    for k in range(SKETCHES if len(starts) else 0):
        values = (shingles ^ factors[k - 1]) * factors[k]
        chosen = []
        for _ in range(SMALLEST):
            hits = np.flatnonzero(values == np.repeat(np.minimum.reduceat(values, starts), sizes))
            chosen.append(hits[np.searchsorted(hits, starts)])
            values[chosen[-1]] = np.uint64(2 ** 64 - 1)
        sketch = np.full(len(starts), k + 1, np.uint64)
        for at in np.sort(chosen, axis=0):
            sketch = mix(sketch * _STEP + shingles[at])
        out[full, k] = sketch
    return out.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = LEAST_SIMILARITY) -> float:
    """Shingles in the best alignment over all different ones; 0 as soon as ``least`` is out of reach.

    No shingle repeats within a text, so the best alignment is the longest run of common shingles that ascends in
    both. The band holds every alignment that reaches ``least``.
    """
    needed = least / (1 + least) * (len(a) + len(b)) - ROUNDING
    if min(len(a), len(b)) < needed:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, return_indices=True)
    near = np.abs(in_a - in_b) <= len(a) + len(b) - 2 * needed + 1
    if near.sum() < needed:
        return 0.0
    path = in_b[near][np.argsort(in_a[near])]
    if (path[1:] > path[:-1]).all():
        length = len(path)
    else:
        ends: list[int] = []
        for place in path.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        length = len(ends)
    return length / (len(a) + len(b) - length)


def _signatures(docs: DataFrame) -> DataFrame:
    def sign(batches):
        for part in small_batches(batches, "text", 2_000_000):
            shingles, bounds, keys = labelled_shingles(part.column("text"))
            sketches = order_sketches(shingles, bounds)
            short = shingles.astype(np.uint32).tobytes()
            packed = [short[4 * a:4 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            offsets = pa.array(np.arange(part.num_rows + 1) * SKETCHES, pa.int32())
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "key_a": keys[:, 0], "key_b": keys[:, 1],
                "sketches": pa.ListArray.from_arrays(offsets, pa.array(sketches.ravel())),
                "shingles": pa.array(packed, pa.binary())})

    return (docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(sign, "doc_id long, key_a long, key_b long, sketches array<long>, shingles binary"))


def _picked(signed: DataFrame, ids: DataFrame, *columns: str) -> DataFrame:
    """Payload columns of the given documents alone, stored, so that no join moves those of all."""
    chosen = signed.join(small(stored(ids.distinct(), "picked-ids")), "doc_id", "left_semi")
    return stored(chosen.dropDuplicates(["doc_id", "key_a", "key_b"]).select("doc_id", *columns), "picked-texts")


def _verified(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingles align."""
    def align(batches):
        for batch in batches:
            keep = [aligned_similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) >= LEAST_SIMILARITY
                    for a, b in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id")))
    of = _picked(signed, ids, "shingles")
    return (pairs.join(of.toDF("a", "of_a"), "a").join(of.toDF("b", "of_b"), "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(align, "a long, b long"))


def _link_across(block: pa.Table, pairs: np.ndarray) -> pa.RecordBatch | None:
    """Aligned pairs that join the block's components; fewer than its rows, since joined components need no more.

    A pair that shares several sketches is tried under the first of them alone, and only if its shingle counts allow
    the least similarity.
    """
    component, ids = block.column("component").to_numpy().copy(), block.column("doc_id").to_numpy()
    sketch = block.column("sketch")[0].as_py()
    sketches = block.column("sketches").combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
    shingles = [np.frombuffer(x, np.uint32) for x in block.column("shingles").to_pylist()]
    bins = np.array([np.bincount(x % BINS, minlength=BINS) for x in shingles])
    sizes = bins.sum(1)
    needed = LEAST_SIMILARITY / (1 + LEAST_SIMILARITY)
    found = []
    for row in range(len(ids)):
        other = np.flatnonzero(pairs[row] & (component != component[row]))
        shared = sketches[other] == sketches[row]
        other = other[shared.any(1) & (sketches[row][shared.argmax(1)] == sketch)]
        common = np.minimum(bins[other], bins[row]).sum(1)
        for k in other[common >= needed * (sizes[other] + sizes[row]) - ROUNDING]:
            if component[k] != component[row] and aligned_similarity(shingles[row], shingles[k]) >= LEAST_SIMILARITY:
                found.append((ids[row], ids[k]))
                component[component == component[k]] = component[row]
    return pa.record_batch(dict(zip("ab", np.array(found).T, strict=True))) if found else None


def link_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, component_id, kept): one row per id, with the smallest id that near copies reach.

    Within each group of candidates all are first aligned with the smallest, which settles groups of copies in
    linear work. Where a group still holds several components, every pair across them is tried, in blocks, unless its
    shingle counts rule it out or earlier pairs have joined its components. Equal texts are near copies, empty ones too. Null texts stay alone, rows with a null
    id have no result, and an id that comes with several texts joins their components.
    """
    signed = stored(_signatures(docs), "text-signatures")
    distinct = stored(signed.groupBy("key_a", "key_b").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"), F.first("sketches").alias("sketches"),
        F.first(F.length("shingles") > 0).alias("has_words")), "distinct-texts")
    copies = (signed.select("doc_id", "key_a", "key_b").join(distinct.where("n > 1").select("key_a", "key_b", "first"), ["key_a", "key_b"])
              .select(F.col("doc_id").alias("a"), F.col("first").alias("b")))

    members = distinct.where("has_words").select(F.col("first").alias("doc_id"), F.explode("sketches").alias("sketch")).distinct()
    groups = members.groupBy("sketch").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = stored(members.join(groups, "sketch"), "sketch-groups")
    pairs = stored(members.where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct(), "text-pairs")
    links = stored(_verified(pairs, signed), "text-links")

    placed = stored(members.join(components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "sketch", "doc_id", F.coalesce("component", "doc_id").alias("component")), "placed-texts")
    open_groups = placed.groupBy("sketch").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    left = stored(placed.join(open_groups.select("sketch"), "sketch", "left_semi"), "open-groups")
    left = left.join(_picked(signed, left.select("doc_id"), "sketches", "shingles"), "doc_id")
    across = compare_in_blocks(left, ["sketch"], "doc_id", ["sketch", "component", "sketches", "shingles"], _link_across, "a long, b long")
    links = links.unionByName(across).unionByName(copies)

    component = F.coalesce("component", "doc_id")
    ids = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    return (ids.join(components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the document with the smallest id stays.

    A repeated id keeps one of its rows. Rows with a null id stay.
    """
    copies = settled(lambda: link_texts(docs).where("NOT kept").select("doc_id"), "near-copies")
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    # The texts are read once and only shuffled if there are too many copies for a broadcast.
    left = docs.join(small(copies.unionByName(repeated.withColumn("doc_id", F.col("doc_id").cast("long")))), "doc_id", "left_anti")
    if repeated.take(1):
        again = repeated.join(copies, "doc_id", "left_anti")
        left = left.unionByName(docs.join(small(again), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return left.select(*docs.columns)
