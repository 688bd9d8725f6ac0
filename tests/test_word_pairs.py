"""Pairs of word forms are counted as numbers, in parts that fit a task's memory. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import random

import pyarrow as pa
import pytest

from wortwerk.operators import slices

SLICES_OF = [[0, 1], [0, 2], [0, 1, 1]]


def test_shuffles_before_ngrams_keep_their_tasks(spark):
    tokens = spark.createDataFrame([(1, 1, at, "ab", None, "NN") for at in range(9)], "doc_id long, sent_id int, tok_idx int, word string, lemma string, pos string")
    meta = spark.createDataFrame([(1, "p", "u", "t", datetime.date(2022, 5, 1), datetime.datetime(2024, 1, 1))],
                                 "doc_id long, corpus string, url string, title string, pub_date date, ingested_at timestamp")
    catalogue = spark.createDataFrame([("p", "u", "all", "AT", "W", "x")], "corpus string, url string, audience string, country string, city string, pub_form string")
    assert "REPARTITION_BY_NUM" in slices.build_ngrams(tokens, meta, catalogue)._jdf.queryExecution().executedPlan().toString()
