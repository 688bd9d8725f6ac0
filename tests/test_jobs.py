"""Properties of whole jobs: incremental merges, streams, vectors and sinks."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wortwerk.operators import ngrams, vectors
from wortwerk.plans import dictionary, trends
from wortwerk.plans import vectors as vector_jobs
from wortwerk.streaming.word_counts import stream_daily_word_counts

TS = dt.datetime


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def tiny_corpus(spark, scratch):
    """Three documents; doc 2 is re-ingested a day later with a moved date, doc 3 arrives undated."""
    tokens = spark.createDataFrame(
        [(1, 0, 0, "Die", "die", "ART"), (1, 0, 1, "Ärztin", "Ärztin", "NN"), (1, 0, 2, "kam", "kommen", "VVFIN"),
         (1, 0, 0, "Die", "die", "ART"),
         (2, 0, 0, "die", "die", "ART"), (2, 0, 1, "Zeitung", "Zeitung", "NN"),
         (3, 0, 0, "Neu", None, "ADJD")],
        "doc_id long, sent_id int, tok_idx int, word string, lemma string, pos string")
    meta = spark.createDataFrame(
        [(1, "A", None, "t", dt.date(2021, 1, 1), TS(2021, 1, 1, 5)),
         (2, "A", None, "t", dt.date(2021, 1, 2), TS(2021, 1, 2, 5)),
         (2, "A", None, "t2", dt.date(2022, 3, 4), TS(2021, 1, 3, 5)),
         (2, "A", None, "t2", dt.date(2022, 3, 4), TS(2021, 1, 3, 5)),
         (3, "B", None, "t", None, TS(2021, 1, 3, 6))],
        "doc_id long, corpus string, url string, title string, pub_date date, ingested_at timestamp")
    base = os.path.join(scratch, "tables")
    tokens.write.parquet(f"{base}/corpus_tokens.parquet")
    meta.write.parquet(f"{base}/text_meta.parquet")
    return base


def test_rows_with_query_terms(spark):
    from wortwerk.operators.slices import reduce_to_query_terms

    table = spark.createDataFrame([("s", "a b", 1), ("t", "a b", 2), ("s", "ab c", 3), ("s", "c a", 4)], "slice string, ngram string, freq int")
    kept = reduce_to_query_terms(table, spark.createDataFrame([("a",), ("x",)], "term string"))
    assert sorted(r.freq for r in kept.collect()) == [1, 2, 4]


def test_stream_counts_equal_unigram_index(spark, tiny_corpus, scratch):
    counts = stream_daily_word_counts(spark, tiny_corpus, os.path.join(scratch, "stream"))
    uni = (trends.build_ngram_index(spark, tiny_corpus).where(F.col("n") == 1)
           .groupBy("date", F.col("words")[0].alias("word")).agg(F.sum("freq").alias("freq")))
    assert _same(counts, uni)


def test_stream_counts_on_sample_tables(spark, sf0001, scratch):
    counts = stream_daily_word_counts(spark, sf0001, os.path.join(scratch, "stream2"))
    uni = (trends.build_ngram_index(spark, sf0001).where(F.col("n") == 1)
           .groupBy("date", F.col("words")[0].alias("word")).agg(F.sum("freq").cast("long").alias("freq")))
    assert _same(counts, uni)


def test_exact_neighbours_match_numpy(spark, sf001):
    v = vector_jobs.model_vectors(spark, sf001)
    rows = v.collect()
    words = [r.word for r in rows]
    m = np.array([r.vector for r in rows])
    norms = np.linalg.norm(m, axis=1)
    q = words.index("die")
    sims = np.where((norms > 0) & (norms[q] > 0), m @ m[q] / np.where(norms > 0, norms, 1) / max(norms[q], 1e-300), 0)
    order = sorted((-s, w) for w, s in zip(words, sims) if w != "die")[:10]
    got = vector_jobs.most_similar(spark, sf001).where(F.col("query") == "die").orderBy("rank").collect()
    assert [r.word for r in got] == [w for _, w in order]
    assert [r.similarity for r in got] == pytest.approx([-s for s, _ in order], abs=1e-9)


def test_approximate_neighbours_recall(spark, sf001):
    v = vector_jobs.model_vectors(spark, sf001)
    exact = vectors.most_similar(v, v.select(F.col("word").alias("query")), 10)
    approx = vector_jobs.approx_most_similar_all(spark, sf001)
    found = (exact.join(approx.select(F.col("word").alias("query"), F.col("neighbour").alias("word")),
                        ["query", "word"]).groupBy("query").count())
    recall = (exact.groupBy("query").count().withColumnRenamed("count", "n")
              .join(found, "query", "left").select((F.coalesce("count", F.lit(0)) / F.col("n")).alias("r"))
              .agg(F.avg("r")).first()[0])
    assert recall >= 0.9
    assert approx.where(F.col("word") == F.col("neighbour")).count() == 0


def test_projection_laws(spark, sf001):
    rows = vector_jobs.neighbour_projection(spark, sf001).collect()
    assert len(rows) == 11
    x = np.array([r.x for r in rows])
    y = np.array([r.y for r in rows])
    assert abs(x.sum()) < 1e-9 and abs(y.sum()) < 1e-9
    assert x.var() >= y.var()


def test_neighbour_graph_has_all_pairs(spark, sf001):
    rows = vector_jobs.neighbour_graph(spark, sf001).collect()
    assert len(rows) == 55 and all(r.rank_a < r.rank_b for r in rows)


def test_compare_queries_keeps_every_label(spark, sf001):
    rows = dictionary.compare_queries(spark, sf001).collect()
    assert sorted(r.label for r in rows) == ["lemma", "lemma_pos_definition_gender", "segmentation"]
    assert all(r.lemmas == sorted(r.lemmas) for r in rows)


def test_unigram_counts_sum_to_norm(spark, sf0001):
    idx = trends.build_ngram_index(spark, sf0001)
    norms = trends.build_norms(spark, sf0001)
    summed = idx.groupBy("n", "date").agg(F.sum("freq").cast("long").alias("total"))
    assert _same(summed, norms)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = trends.search_wildcard(spark, sf0001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = trends.search_wildcard(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(str, before)) == sorted(map(str, after))


def test_years_are_newest_first(spark, sf0001):
    years = [r.year for r in ngrams.available_years(trends.build_norms(spark, sf0001)).collect()]
    assert years == sorted(years, reverse=True)
