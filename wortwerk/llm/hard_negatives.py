"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Anchors form spanning trees of short edges. A row's score at an anchor differs from its score at the parent anchor by
at most the edge's length times the row's norm, so most scores of a child are bounded without computing them. Only rows
whose bounds reach what is searched for are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wortwerk.llm.tables import stored
from wortwerk.operators.common import top_k_per_group

STEPS = 256          # components become whole numbers of 1/256, so scores are exact and ties are true ties
POSITIVES = 5        # nearest rows of an anchor's own label
NEGATIVES = 10       # per positive
WINDOW = (30, 90)    # a negative's score in per cent of the positive's
TREE_ROWS = 2_000    # anchors of one spanning tree
BLOCK_ROWS = 20_000  # rows that one task compares with a tree
SLICE_ROWS = 2_000   # rows whose bounds are held for a whole tree
_LARGEST = float(2 ** 63 - 1024)


def whole_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """A row of whole numbers per vector; shorter vectors are filled up with zeros."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(sizes), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(values.flatten().to_numpy().astype(np.float64) * STEPS)
    return out


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in an order where parents come first, the place of each one's parent in it, and the edge lengths."""
    order, parent, gap = np.zeros(len(x), int), np.zeros(len(x), int), np.zeros(len(x))
    near, host = np.full(len(x), np.inf), np.zeros(len(x), int)
    squares, left = (x * x).sum(1), np.ones(len(x), bool)
    at = 0
    for place in range(len(x)):
        order[place], parent[place], gap[place] = at, host[at], 0 if place == 0 else np.linalg.norm(x[at] - x[order[host[at]]])
        left[at] = False
        distance = squares + squares[at] - 2 * (x @ x[at])
        closer = left & (distance < near)
        near[closer], host[closer] = distance[closer], place
        at = int(np.argmin(np.where(left, near, np.inf)))
        if not left[at]:
            at = int(np.argmax(left))
    return order, parent, gap


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores with their ids, ties by smaller id."""
    if len(ids) > 4 * most:
        high = scores >= np.partition(scores, len(scores) - most)[len(scores) - most]
        ids, scores = ids[high], scores[high]
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]


def search_tree(anchors: np.ndarray, parent: np.ndarray, gap: np.ndarray, windows: list[list[tuple]],
                fits: Callable[[int, slice], np.ndarray], ids: np.ndarray, x: np.ndarray,
                most: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For each anchor and each of its windows (low, high), the ``most`` best rows that score within it.

    ``fits(i, part)`` marks the rows of a part that may answer anchor i.
    """
    width = min(anchors.shape[1], x.shape[1])
    anchors, x = anchors[:, :width], x[:, :width]
    found = [[(np.zeros(0, np.int64), np.zeros(0))] * len(w) for w in windows]
    for start in range(0, len(x), SLICE_ROWS):
        here = slice(start, start + SLICE_ROWS)
        part, names = x[here], ids[here]
        norms = np.linalg.norm(part, axis=1) * (1 + 1e-9)
        low, high = np.empty((2, len(anchors), len(part)))
        for i, anchor in enumerate(anchors):
            if i == 0:
                low[0] = high[0] = part @ anchor
            else:
                reach = gap[i] * norms + 0.5
                low[i], high[i] = low[parent[i]] - reach, high[parent[i]] + reach
            reached = np.zeros(len(part), bool)
            for (least, top), (_, scores) in zip(windows[i], found[i], strict=True):
                reached |= (high[i] >= (max(least, scores[-1]) if len(scores) == most else least)) & (low[i] <= top)
            at = np.flatnonzero(reached & fits(i, here))
            if not len(at):
                continue
            exact = np.clip(part[at] @ anchor, -_LARGEST, _LARGEST)
            low[i, at] = high[i, at] = exact
            for k, (least, top) in enumerate(windows[i]):
                inside = (exact >= least) & (exact <= top)
                if inside.any():
                    old_ids, old_scores = found[i][k]
                    found[i][k] = _best(np.append(old_ids, names[at[inside]]), np.append(old_scores, exact[inside]), most)
    return found


def _span(anchors: DataFrame) -> DataFrame:
    """Anchors of each ``tree`` with their place, parent and edge length."""
    def span(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        order, parent, gap = spanning_tree(whole_vectors(rows.column("embedding")))
        return (rows.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order))))
                .append_column("parent", pa.array(parent)).append_column("gap", pa.array(gap)))

    kind = anchors.schema["embedding"].dataType.simpleString()
    label = anchors.schema["label"].dataType.simpleString()
    return anchors.groupBy("tree").applyInArrow(
        span, f"vec_id long, label {label}, embedding {kind}, tree long, place long, parent long, gap double")


def _search(anchors: DataFrame, rows: DataFrame, trees: int, blocks: int, most: int, same_label: bool) -> DataFrame:
    """(anchor_id, least, most, vec_id, score): the best rows within each anchor's windows, per block of rows."""
    def search(of_anchors: pa.Table, of_rows: pa.Table) -> pa.Table:
        if not of_anchors.num_rows or not of_rows.num_rows:
            return none
        of_anchors = of_anchors.sort_by("place")
        names, ids = of_anchors.column("vec_id").to_numpy(), of_rows.column("vec_id").to_numpy()
        windows = [[(w["least"], w["most"]) for w in ws] for ws in of_anchors.column("windows").to_pylist()]
        codes = pa.concat_arrays([*of_anchors.column("label").chunks, *of_rows.column("label").chunks]).dictionary_encode().indices.to_numpy()
        own, labels = codes[:len(names)], codes[len(names):]

        def fits(i: int, part: slice) -> np.ndarray:
            return (labels[part] == own[i]) & (ids[part] != names[i]) if same_label else labels[part] != own[i]

        found = search_tree(whole_vectors(of_anchors.column("embedding")), of_anchors.column("parent").to_numpy(),
                            of_anchors.column("gap").to_numpy(), windows, fits, ids, whole_vectors(of_rows.column("embedding")), most)
        out = [(name, least, top, *pair) for name, ws, per_window in zip(names, windows, found, strict=True)
               for (least, top), (hits, scores) in zip(ws, per_window, strict=True) for pair in zip(hits, scores, strict=True)]
        return pa.table([np.array(column) for column in zip(*out, strict=True)], names=none.column_names).cast(none.schema) if out else none

    none = pa.table({"anchor_id": pa.array([], pa.int64()), "least": pa.array([], pa.float64()), "most": pa.array([], pa.float64()),
                     "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    cell = F.col("tree") * blocks + F.col("block")
    asking = (anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("cell", cell)
              .select("cell", "vec_id", "label", "embedding", "place", "parent", "gap", "windows"))
    asked = (rows.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(blocks)))
             .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).withColumn("cell", cell)
             .select("cell", "vec_id", "label", "embedding"))
    return (asking.groupBy("cell").cogroup(asked.groupBy("cell"))
            .applyInArrow(search, "anchor_id long, least double, most double, vec_id long, score long"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``vectors``.

    ``vectors`` has (vec_id, embedding, label); other columns are ignored. Scores are inner products of whole numbers,
    higher ones first, ties by smaller id. An anchor's positives are its best rows of the same label. A positive's
    negatives are the best rows of other labels that score within the window, given in per cent of the positive's
    score; a negative score has an empty window. Rows with a null id, label or vector, or with null or non-finite
    components, take no part. Of rows with one id the least by label and vector counts. Shorter vectors count as
    filled up with zeros, and scores end at the range of a long. Every anchor is compared with every row, in blocks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = stored(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(F.col("embedding").isNotNull() & finite)
                  .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("row"))
                  .select("vec_id", "row.label", "row.embedding"), "scored-vectors")
    counts = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    blocks, trees = (max(1, -(-n // size)) for n, size in zip(counts, (BLOCK_ROWS, TREE_ROWS), strict=True))
    anchors = stored(_span(rows.where(is_anchor).withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees)))), "anchor-trees")

    whole = F.array(F.struct(F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most")))
    score = F.col("score").cast("double")
    near = _search(anchors.withColumn("windows", whole), rows, trees, blocks, positives, True)
    near = stored(top_k_per_group(near, ["anchor_id"], [F.col("score").desc(), F.col("vec_id").asc()], positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(score * window[0] / 100).cast("double").alias("least"), F.floor(score * window[1] / 100).cast("double").alias("most")), "positives")
    windows = (near.where("least <= most").groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_set(F.struct("least", "most")).alias("windows")))
    hits = _search(anchors.join(windows, "vec_id", "left").withColumn("windows", F.coalesce("windows", F.slice(whole, 1, 0))),
                   rows, trees, blocks, negatives, False)
    best = top_k_per_group(hits, ["anchor_id", "least", "most"], [F.col("score").desc(), F.col("vec_id").asc()], negatives)
    return near.join(best, ["anchor_id", "least", "most"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
