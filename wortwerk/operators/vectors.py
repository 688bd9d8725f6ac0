"""Word-vector similarity: cosine, nearest neighbours, neighbourhoods and their projection.

Vectors are ``array<double>`` rows of (model, word, vector). Norms are computed
once per row, since higher-order array functions run interpreted. A zero
vector has cosine 0 with everything.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wortwerk.operators.common import top_k_per_group


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a: Column, b: Column, norm_a: Column | None = None, norm_b: Column | None = None) -> Column:
    """a·b / (|a| |b|), and 0 when either vector is all zeros."""
    na = norm(a) if norm_a is None else norm_a
    nb = norm(b) if norm_b is None else norm_b
    return F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb)).otherwise(F.lit(0.0))


def with_norms(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("norm", norm(F.col("vector")))


def word_similarity(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cosine of each (word, other) pair; unknown words give no row."""
    v = with_norms(vectors.select("word", "vector"))
    a = v.select(F.col("word"), F.col("vector").alias("va"), F.col("norm").alias("na"))
    b = v.select(F.col("word").alias("other"), F.col("vector").alias("vb"), F.col("norm").alias("nb"))
    return (pairs.select("word", "other").join(a, "word").join(b, "other")
            .select("word", "other", cosine(F.col("va"), F.col("vb"), F.col("na"), F.col("nb")).alias("similarity")))


def similarity_to(vectors: DataFrame, query: str) -> DataFrame:
    """Every word of the vectors paired with ``query`` (the query itself included)."""
    pairs = vectors.select("word", F.lit(query).alias("other"))
    return word_similarity(vectors, pairs)


def most_similar(vectors: DataFrame, queries: DataFrame, k: int = 10, group: Sequence[str] = ()) -> DataFrame:
    """Exact top-k neighbours by cosine for each query word, the query itself excluded by name.

    ``queries`` holds a ``query`` column (and the ``group`` columns, e.g. model).
    The query vectors are a short list, so they are broadcast and every word is
    scored against them in one pass; a per-partition group limit keeps only k
    candidates per query and partition before the final ranking.
    """
    group = list(group)
    v = with_norms(vectors.select(*group, "word", "vector"))
    q = (queries.select(*group, "query").distinct()
         .join(v.select(*group, F.col("word").alias("query"), F.col("vector").alias("qv"), F.col("norm").alias("qn")),
               group + ["query"]))
    on = group if group else None
    if on:
        scored = v.join(F.broadcast(q), on)
    else:
        scored = v.withColumn("_one", F.lit(1)).join(F.broadcast(q.withColumn("_one", F.lit(1))), "_one").drop("_one")
    scored = (scored.where(F.col("word") != F.col("query"))
              .select(*group, "query", "word",
                      cosine(F.col("vector"), F.col("qv"), F.col("norm"), F.col("qn")).alias("similarity")))
    ranked = top_k_per_group(scored, group + ["query"], [F.col("similarity").desc(), F.col("word").asc()], k)
    return ranked.select(*group, "query", F.col("rank").cast("int"), "word", "similarity")


def neighbourhood(vectors: DataFrame, query: str, k: int = 10) -> DataFrame:
    """The query (rank 0) and its k nearest neighbours (ranks 1..k) with their vectors."""
    spark = vectors.sparkSession
    q = spark.createDataFrame([(query,)], "query string")
    nn = most_similar(vectors, q, k).select("query", "rank", "word")
    members = nn.unionByName(q.select("query", F.lit(0).alias("rank"), F.col("query").alias("word")))
    # Members are k + 1 rows, and the query must exist in the vectors.
    return members.join(vectors.select("word", "vector"), "word").select("query", "rank", "word", "vector")


def neighbour_graph(vectors: DataFrame, query: str, k: int = 10) -> DataFrame:
    """Cosine of every pair of neighbourhood members with rank_a < rank_b."""
    m = with_norms(neighbourhood(vectors, query, k))
    a = m.select("query", F.col("word").alias("word_a"), F.col("rank").alias("rank_a"),
                 F.col("vector").alias("va"), F.col("norm").alias("na"))
    b = m.select("query", F.col("word").alias("word_b"), F.col("rank").alias("rank_b"),
                 F.col("vector").alias("vb"), F.col("norm").alias("nb"))
    pairs = a.join(b, "query").where(F.col("rank_a") < F.col("rank_b"))
    return pairs.select("word_a", "word_b", "rank_a", "rank_b",
                        cosine(F.col("va"), F.col("vb"), F.col("na"), F.col("nb")).alias("similarity"))


PROJECTION_SCHEMA = "query string, word string, rank int, x double, y double"


def neighbour_projection(vectors: DataFrame, query: str, k: int = 10) -> DataFrame:
    """2-D principal-component coordinates of the query and its k neighbours, fitted on them alone.

    One small group per query word (k + 1 vectors) goes through NumPy's SVD.
    """
    m = neighbourhood(vectors, query, k)

    # Defined here so that it is shipped to the Python workers by value.
    def project(pdf: pd.DataFrame) -> pd.DataFrame:
        """Centred 2-D PCA of one neighbourhood; each axis signed so its largest loading is positive."""
        pdf = pdf.sort_values("rank")
        x = np.vstack(pdf["vector"].to_numpy()).astype(float)
        centred = x - x.mean(axis=0)
        _, _, vt = np.linalg.svd(centred, full_matrices=False)
        axes = vt[:2].copy()
        for i in range(axes.shape[0]):
            j = np.argmax(np.abs(axes[i]))
            if axes[i, j] < 0:
                axes[i] = -axes[i]
        coords = centred @ axes.T
        if coords.shape[1] < 2:
            coords = np.hstack([coords, np.zeros((coords.shape[0], 2 - coords.shape[1]))])
        return pd.DataFrame({"query": pdf["query"].to_numpy(), "word": pdf["word"].to_numpy(),
                             "rank": pdf["rank"].astype("int32").to_numpy(),
                             "x": coords[:, 0], "y": coords[:, 1]})

    return m.groupBy("query").applyInPandas(project, PROJECTION_SCHEMA)


def neighbour_drift(vectors: DataFrame, query: str, k: int = 10, reference_model: str = "full") -> DataFrame:
    """Top-k neighbours of ``query`` in every model, flagged when also a neighbour in the reference model."""
    spark = vectors.sparkSession
    models = vectors.select("model").distinct()
    q = models.withColumn("query", F.lit(query))
    nn = most_similar(vectors, q, k, group=["model"])
    ref = nn.where(F.col("model") == reference_model).select("word", F.lit(True).alias("in_full"))
    return (nn.join(ref, "word", "left")
            .select("model", "rank", "word", "similarity", F.coalesce("in_full", F.lit(False)).alias("in_full")))


def most_similar_all(vectors: DataFrame, k: int = 10, block_words: int = 2000) -> DataFrame:
    """The k nearest neighbours of every word, by exact cosine.

    The words are dealt into parts of about ``block_words``. Each pair of parts is one matrix product in a task of its
    own, which passes on only the best k per word, so memory and output grow with the vocabulary and not with its
    square. Ties go by word; a word that comes twice counts once; zero vectors have similarity 0 with all.
    """
    words = vectors.where(F.size("vector") > 0).select("word", "vector").dropDuplicates(["word"])
    parts = max(1, -(-words.count() // block_words))
    part = F.pmod(F.xxhash64("word"), F.lit(parts))
    others = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asking = words.select(part.alias("i"), others.alias("j"), "word", "vector", F.lit(True).alias("asks"))
    asked = words.select(others.alias("i"), part.alias("j"), "word", "vector", F.lit(False).alias("asks"))

    def best(block: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for asks in (True, False):
            side = block[block["asks"] == asks].sort_values("word")
            x = np.array(side["vector"].tolist(), dtype=float).reshape(len(side), -1)
            length = np.sqrt((x * x).sum(axis=1))
            sides.append((side["word"].to_numpy(), x / np.where(length > 0, length, 1)[:, None]))
        (names, x), (found, y) = sides
        if not len(names) or not len(found):
            return pd.DataFrame({"word": [], "neighbour": [], "similarity": []})
        cosines = x @ y.T
        cosines[names[:, None] == found[None, :]] = -np.inf
        order = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
        out = pd.DataFrame({"word": np.repeat(names, order.shape[1]), "neighbour": found[order].ravel(),
                            "similarity": np.take_along_axis(cosines, order, axis=1).ravel()})
        return out[np.isfinite(out["similarity"])]

    scored = asking.unionByName(asked).groupBy("i", "j").applyInPandas(best, "word string, neighbour string, similarity double")
    ranked = top_k_per_group(scored, ["word"], [F.col("similarity").desc(), F.col("neighbour").asc()], k)
    return ranked.select("word", F.col("rank").cast("int"), "neighbour", "similarity")


def usage_change(first: DataFrame, second: DataFrame, k: int = 10, word: str | None = None) -> DataFrame:
    """(word, stability, neighbours_kept): how alike each word's neighbourhood is in two models of (word, vector).

    Words need a vector in both models that isn't zero in either. ``stability`` is the cosine between the word's
    similarities, in each model, to all words that are among its k neighbours in one of them. Naming a single ``word``
    gives its row alone, and an error if a model lacks it.
    """
    models = [with_norms(v.select("word", "vector")).where("norm > 0") for v in (first, second)]
    if word is not None and not all(m.where(F.col("word") == word).take(1) for m in models):
        raise ValueError(f"a model has no vector for {word!r}")
    both = models[0].select("word").join(models[1].select("word"), "word", "left_semi").distinct()
    models = [m.join(both, "word", "left_semi").dropDuplicates(["word"]).checkpoint() for m in models]
    near = None
    for m in models:
        asked = queries_frame(m.sparkSession, [word]) if word is not None else None
        found = most_similar(m, asked, k).select(F.col("query").alias("word"), F.col("word").alias("neighbour")) if asked is not None else \
            most_similar_all(m, k).select("word", "neighbour")
        near = found if near is None else near.unionByName(found)
    pairs = near.groupBy("word", "neighbour").agg((F.count(F.lit(1)) == 2).alias("kept"))
    for name, m in zip("uv", models, strict=True):
        of = m.select("word", F.col("vector").alias("a"), F.col("norm").alias("n"))
        other = m.select(F.col("word").alias("neighbour"), F.col("vector").alias("b"), F.col("norm").alias("m"))
        pairs = pairs.join(of, "word").join(other, "neighbour").withColumn(name, cosine(F.col("a"), F.col("b"), F.col("n"), F.col("m"))).drop("a", "b", "n", "m")
    size = F.sqrt(F.sum(F.col("u") * F.col("u")) * F.sum(F.col("v") * F.col("v")))
    stability = F.when(size > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.sum(F.col("u") * F.col("v")) / size))).otherwise(0.0)
    return pairs.groupBy("word").agg(stability.alias("stability"), F.count_if("kept").cast("int").alias("neighbours_kept"))


def queries_frame(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(w,) for w in words], "query string")
