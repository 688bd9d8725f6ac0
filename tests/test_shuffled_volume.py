"""Tables of n-grams shuffle tokens or windows once, never each n-gram. All words are made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import random

import pytest

from wortwerk.operators import ngrams, slices
from wortwerk.operators.corpus import load_corpus, tokens_once
from wortwerk.plans import derived

TOKENS = "doc_id long, sent_id int, tok_idx int, word string, lemma string, pos string"
META = "doc_id long, corpus string, url string, title string, pub_date date, ingested_at timestamp"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def corpus(spark):
    random.seed(3)
    tokens = [(doc, sent, at, random.choice(["Ab", "cd", "e f", "gh"]), "x", "NN")
              for doc in range(12) for sent in range(4) for at in range(9) if random.random() < 0.95]
    now = datetime.datetime(2024, 1, 1)
    meta = [(doc, ["p", "q", None][doc % 3], "u", "t", datetime.date(2022 + doc % 2, 5, 1 + doc % 4 // 3), now) for doc in range(11)]
    return spark.createDataFrame(tokens + tokens[:50], TOKENS), spark.createDataFrame(meta, META)


def test_the_index_counts_ngrams_where_the_tokens_of_a_day_are(corpus):
    found = plan(ngrams.build_ngram_index(*corpus))
    assert "rangepartitioning(date" in found
    assert "hashpartitioning(n" not in found and "words#" not in "".join(x for x in found.splitlines() if "Exchange" in x)


def test_crowded_days_give_the_same_index(corpus, monkeypatch):
    def rows():
        return sorted(map(repr, ngrams.build_ngram_index(*corpus).collect()))

    whole = rows()
    monkeypatch.setattr(ngrams, "DAY_DOCUMENTS", 3)
    assert rows() == whole
    monkeypatch.setattr(ngrams, "MOST_DATES", 0)
    assert rows() == whole


def shuffles_of_ngrams(found: str) -> list[str]:
    return [x for x in found.splitlines() if "Exchange hashpartitioning" in x and ("ngram#" in x or "words#" in x)]


def test_slices_count_ngrams_after_one_shuffle_of_windows(spark, corpus):
    catalogue = spark.createDataFrame([("p", "u", "all", "AT", "W", "x"), ("q", "u", "young", "DE", "B", "x")],
                                      "corpus string, url string, audience string, country string, city string, pub_form string")
    counted = slices.build_ngrams(*corpus, catalogue)
    assert not shuffles_of_ngrams(plan(counted))
    tokens = {(doc, sent, at): word for doc, sent, at, word, *_ in corpus[0].collect()}
    expected = {}
    for doc, sent, at in tokens:
        for n in (3, 5, 7):
            words = [tokens.get((doc, sent, at + k)) for k in range(n)]
            if None not in words:
                expected[n, " ".join(words)] = expected.get((n, " ".join(words)), 0) + 1
    whole = counted.where("slicing = 'all'").collect()
    assert len(whole) == len(expected) and {(r["n"], r["ngram"]): r["freq"] for r in whole} == expected


CATALOGUE = "corpus string, url string, audience string, country string, city string, pub_form string"


@pytest.fixture(scope="module")
def catalogue(spark):
    return spark.createDataFrame([("p", "u", "all", "AT", "W", "x"), ("q", "u", "young", "DE", "B", "x")], CATALOGUE)


def shuffles(found: str, *columns: str) -> list[str]:
    return [x for x in found.splitlines() if "Exchange hashpartitioning" in x and all(f"{c}#" in x for c in columns)]


def test_frequencies_are_rolled_up_where_the_counts_of_a_word_are(corpus, catalogue):
    found = plan(slices.build_frequencies(*corpus, catalogue))
    assert not shuffles(found, "_groupingexpression", "word") and not shuffles(found, "tok_idx")


def test_clean_tokens_stay_where_their_sentences_are(spark, corpus):
    texts = spark.createDataFrame([(1, 1, "Ab cd")], "doc_id long, sent_id int, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loaded = load_corpus(corpus[0], texts)
        assert not shuffles(plan(loaded), "tok_idx") and "SortMergeJoin" in plan(loaded)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert loaded.count() == corpus[0].distinct().count()


def test_pairs_of_words_are_not_shuffled_before_they_are_counted(corpus, catalogue):
    found = slices.build_cooccurrences(*corpus, catalogue, min_freq=2, min_sig=-1e9)
    assert not shuffles(plan(found), "form", "other")
    sentences = {}
    for doc, sent, _, word, *_ in corpus[0].collect():
        sentences.setdefault((doc, sent), set()).add(word)
    together = {}
    for words in sentences.values():
        for pair in itertools.combinations(sorted(words), 2):
            together[pair] = together.get(pair, 0) + 1
    holding = {w: sum(w in s for s in sentences.values()) for w in set().union(*sentences.values())}
    expected = {p: k for p, k in together.items() if k >= 2 and k > holding[p[0]] * holding[p[1]] / len(sentences)}
    assert {(r["word"], r["partner"]): r["freq"] for r in found.where("slicing = 'all'").collect()} == expected


def test_form_lookup_brings_readings_together_once(corpus):
    found = plan(ngrams.build_form_lookup(*corpus))
    assert len(shuffles(found, "word")) == 2 and not shuffles(found, "tok_idx")


def test_form_lookup_shuffles_counted_readings(corpus):
    found = plan(ngrams.build_form_lookup(*corpus))
    assert "partial_sum(c#" in found


def test_norms_count_tokens_where_they_are_read(spark):
    places = [*range(70), 71, 130]
    tokens = spark.createDataFrame([(1, 1, at, "ab", None, "NN") for at in places + places[60:]] + [(1, 2, 0, "ab", None, "NN")], TOKENS)
    meta = spark.createDataFrame([(1, "p", "u", "t", datetime.date(2022, 5, 1), datetime.datetime(2024, 1, 1))], META)
    norms = ngrams.build_norms(tokens, meta)
    assert "collect_set" not in plan(norms)
    assert {r["n"]: r["total"] for r in norms.collect()} == {1: 73, 2: 71, 3: 70}


def test_only_documents_with_copies_are_shuffled_to_drop_them(corpus, catalogue):
    once = tokens_once(corpus[0])
    assert sorted(map(repr, once.collect())) == sorted(map(repr, corpus[0].distinct().collect()))
    assert "LeftAnti" in plan(slices.build_frequencies(*corpus, catalogue))


def test_form_lookup_leaves_tokens_where_they_are(corpus):
    assert "LeftAnti" in plan(ngrams.build_form_lookup(*corpus))


def test_ngrams_of_slices_shuffle_forms_only(corpus, catalogue):
    assert not [x for x in plan(slices.build_ngrams(*corpus, catalogue)).splitlines() if "collect_" in x and "lemma" in x]


def test_stored_ngrams_hold_the_slicing_they_are_for(spark, sf0001):
    stored = derived.slice_ngrams(spark, sf0001, 3, "country")
    assert [r["slicing"] for r in stored.select("slicing").distinct().collect()] == ["country"]


@pytest.mark.parametrize("compare", [slices.slice_keywords, slices.slice_distances])
def test_slices_of_a_word_are_brought_together_once(spark, compare):
    rows = [("time", "2020", "ab", "ab", "NN", 3), ("time", "2021", "ab", "ab", "NN", 1), ("time", "2021", "cd", "cd", "NN", 2)]
    freqs = spark.createDataFrame(rows, "slicing string, slice string, word string, lemma string, pos string, freq long")
    assert not shuffles(plan(compare(freqs)), "slice", "word")
