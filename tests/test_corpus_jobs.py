"""Searches over written tables, patterns, person nouns, usage change and merges, against brute force on small rows.

All words and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wortwerk.operators import lexicon, ngrams, noun_model, persons, slices, vectors
from wortwerk.operators.patterns import Token, find_pattern
from wortwerk.operators.search import word_surges
from wortwerk.plans import derived, dictionary, slice_catalogue, trends
from wortwerk.plans import vectors as vector_jobs
from wortwerk.sources.states import replace_table

TOKENS = "doc_id long, sent_id int, tok_idx int, word string, lemma string, pos string"
META = "doc_id long, corpus string, url string, title string, pub_date date, ingested_at timestamp"
INFO = "corpus string, url string, audience string, country string, city string, pub_form string"
LEXICON = "entry_id long, lemma string, segmentation string, pos string, definition string, gender string, source string"
WORDS = [("die", "die", "ART"), ("neue", "neu", "ADJA"), ("Malerin", "Malerin", "NN"), ("Maler", "Maler", "NN"), ("malt", None, "VVFIN"), (".", ".", "$.")]


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Random sentences of a few words in 30 documents, of which some arrive twice, late or undated."""
    random.seed(4)
    tokens = [(d, s, t, *random.choice(WORDS)) for d in range(30) for s in range(6) for t in range(random.randrange(1, 9))]
    tokens += [row for row in tokens if row[0] == 3]
    day = dt.date(2023, 1, 2)
    meta = [(d, f"C{d % 3}", None, "t", None if d % 9 == 8 else day + dt.timedelta(d * 20), dt.datetime(2024, 1, 1 + d % 5, 3)) for d in range(29)]
    meta += [(d, f"C{d % 3}", None, "again", day + dt.timedelta(d), dt.datetime(2024, 1, 4 + d % 4, 9)) for d in range(0, 12, 2)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    tables = {"corpus_tokens": (tokens, TOKENS), "text_meta": (meta, META),
              "source_info": ([(f"C{i}", None, "jugend" if i else "alle", "DE", None, None) for i in range(3)], INFO)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


# Searches over written tables ----------------------------------------------------------------------


def test_searches_read_the_written_index(spark, corpus):
    derived.ngram_index(spark, corpus)
    found = trends.search_simple(spark, corpus)
    assert {re.search("ngram_index|norms|corpus_tokens|text_meta", path)[0] for path in found.inputFiles()} == {"ngram_index", "norms"}
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    assert re.search(r"PartitionFilters: \[.*n#\d+ = 2", plan)


def test_changed_inputs_get_new_tables(spark, corpus, scratch):
    base = f"{scratch}/moving"
    for name in ("corpus_tokens", "text_meta"):
        spark.read.parquet(f"{corpus}/{name}.parquet").where("doc_id < 3").write.parquet(f"{base}/{name}.parquet")
    before = derived.norms(spark, base).agg(F.sum("total")).first()[0]
    spark.read.parquet(f"{corpus}/corpus_tokens.parquet").where("doc_id = 1").write.mode("overwrite").parquet(f"{base}/corpus_tokens.parquet")
    assert derived.norms(spark, base).agg(F.sum("total")).first()[0] < before


def test_slice_search_of_everything_is_the_simple_search(spark, corpus):
    tokens, meta = (spark.read.parquet(f"{corpus}/{t}.parquet") for t in ("corpus_tokens", "text_meta"))
    young = slice_catalogue.slice_ngram_search(spark, corpus)
    chosen = slices.slice_corpus(tokens, meta, spark.read.parquet(f"{corpus}/source_info.parquet"), ("audience",)).where("slice = 'jugend'")
    alone = tokens.join(chosen, "doc_id", "left_semi")
    assert young.agg(F.sum("freq")).first()[0] == ngrams.build_ngram_index(alone, meta, (2,)).where(
        "words[0] = 'die' AND tags[1] = 'NN'").agg(F.sum("freq")).first()[0] > 0


def test_keywords_by_hand(spark):
    rows = [("time", "2020", "a", "x", 40), ("time", "2020", "a", "y", 10), ("time", "2020", "b", "b", 50), ("time", "2021", "b", "b", 100), ("one", "s", "a", "a", 9)]
    got = slices.slice_keywords(spark.createDataFrame(rows, "slicing string, slice string, word string, lemma string, freq long")).collect()
    # a: 50 of 100 tokens in 2020, none of 100 in 2021, so 25 are expected in each.
    assert [(r.slice, r.word, r.freq, r.rest_freq) for r in got] == [("2020", "a", 50, 0), ("2021", "b", 100, 50)]
    assert [r.log_likelihood for r in got] == pytest.approx([100 * math.log(2), 2 * (100 * math.log(100 / 75) + 50 * math.log(50 / 75))])


def test_surges_by_hand(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, day + dt.timedelta(7 * w), [word], n) for w, word, n in
            [(0, "a", 100), (1, "a", 100), (5, "a", 50), (5, "b", 50), (6, "b", 10), (6, "a", 90), (20, "b", 9)]]
    got = word_surges(spark.createDataFrame(rows, "n int, date date, words array<string>, freq long")).collect()
    # Week 5 has only weeks 1 to 4 before it, week 6 has weeks 2 to 5, and nothing lies before weeks 0 and 20.
    assert sorted((r.week, r.word, r.freq, r.earlier_freq) for r in got) == [(day + dt.timedelta(35), "b", 50, 0), (day + dt.timedelta(42), "a", 90, 50)]


def test_query_collocates_equal_the_whole_table(spark, corpus):
    tables = [spark.read.parquet(f"{corpus}/{t}.parquet") for t in ("corpus_tokens", "text_meta", "source_info")]
    found = 0
    for query in ("malt", "Malerin", "neue"):
        whole = slices.collocates_of(slices.build_cooccurrences(*tables, min_sig=0.0), query)
        alone = slices.query_collocates(*tables, query, min_sig=0.0)
        assert same(alone.withColumn("significance", F.round("significance", 9)), whole.withColumn("significance", F.round("significance", 9)))
        found += alone.count()
    assert found > 0


# Patterns ------------------------------------------------------------------------------------------

def brute_pattern(sentence: list[tuple], pattern: list[Token]) -> dict[int, int]:
    """Start and length of every hit in (tok_idx, word, lemma, tag) rows, greedy as a regular expression."""
    def fits(token, row):
        return all(want is None or (have is not None and re.fullmatch(".*".join(map(re.escape, want.split("*"))), have))
                   for want, have in zip((token.word, token.lemma, token.tag), row[1:], strict=True))

    def run(at, rest, start):
        if not rest:
            return at
        token, n = rest[0], 0
        most = len(sentence) if token.most is None else token.most
        while n < most and at + n < len(sentence) and fits(token, sentence[at + n]) and sentence[at + n][0] - sentence[start][0] == at + n - start:
            n += 1
        for k in range(n, token.least - 1, -1):
            if (end := run(at + k, rest[1:], start)) is not None:
                return end
        return None

    ends = {start: run(start, pattern, start) for start in range(len(sentence))}
    return {sentence[start][0]: end - start for start, end in ends.items() if end is not None and end > start}


@pytest.mark.parametrize("pattern", [
    [Token(tag="ART"), Token(tag="ADJA", least=0, most=2), Token(tag="NN", word="*in"), Token(tag="VVFIN")],
    [Token(tag="ADJA", least=0, most=None), Token(lemma="Maler*")],
    [Token(word="die"), Token(least=1, most=3), Token(word=".")],
    [Token(lemma="*", least=2, most=3)]])
def test_patterns_equal_brute_force(spark, pattern):
    random.seed(9)
    rows = []
    for s in range(150):
        places = [t for t in range(9) if random.random() < 0.9]  # some places are missing
        rows += [(1, s, t, *random.choice(WORDS)) for t in places]
    tokens = spark.createDataFrame(rows + rows[:50], TOKENS)
    sentences = {}
    for _, s, *row in rows:
        sentences.setdefault(s, []).append(tuple(row))
    want = {(s, start): n for s, sentence in sentences.items() for start, n in brute_pattern(sentence, pattern).items()}
    got = find_pattern(tokens, pattern).collect()
    assert {(r.sent_id, r.start_idx): r.n_tokens for r in got} == want and len(got) == len(want) > 0
    for r in got:
        words = [row[1] for row in sentences[r.sent_id]]
        assert " ".join(filter(None, (r.left_context, r.hit, r.right_context))) == " ".join(words) and len(r.hit.split(" ")) == r.n_tokens


def test_patterns_need_a_token(spark):
    with pytest.raises(ValueError):
        Token(least=2, most=1)
    with pytest.raises(ValueError):
        find_pattern(spark.createDataFrame([], TOKENS), [Token(least=0)])


# Person nouns --------------------------------------------------------------------------------------

def test_mentions_and_attributes_by_hand(spark):
    tokens = [(1, 0, 0, "neue", "neu", "ADJA"), (1, 0, 1, "Malerinnen", "Malerin", "NN"), (1, 0, 2, "neue", "neu", "ADJA"), (1, 0, 3, "Maler", " Maler", "NN"),
              (2, 0, 0, "Malerin", "Malerin", "NN"), (2, 0, 1, "alt", None, "ADJA"), (2, 0, 2, "Maler", "maler", "NN"), (3, 0, 0, "und", "und", "KON"), (4, 0, 0, "Maler", "Maler", "NN")]
    tokens = spark.createDataFrame(tokens + tokens[:2], TOKENS)
    stamp = dt.datetime(2024, 1, 1)
    meta = spark.createDataFrame([(d, None, None, "t", date, stamp) for d, date in ((1, dt.date(2020, 1, 1)), (2, dt.date(2020, 5, 1)), (3, dt.date(2021, 1, 1)), (4, None))], META)
    nouns = spark.createDataFrame([("Malerin", "feminine"), ("Maler", "masculine")], "lemma string, gender string")
    got = persons.person_mentions(nouns, tokens, meta, ngrams.build_norms(tokens, meta))
    assert sorted(map(tuple, got.collect())) == [(2020, "feminine", 2, 2, 2 / 7 * 1e6), (2020, "masculine", 1, 1, 1 / 7 * 1e6), (2021, "feminine", 0, 0, 0.0), (2021, "masculine", 0, 0, 0.0)]
    assert [tuple(r) for r in persons.person_attributes(nouns, tokens).collect()] == [("neu", 1, 1, 500.0, 500.0)]


def test_person_nouns_are_recognised(spark, sf001, scratch):
    path = f"{scratch}/model"
    got = dictionary.recognise_person_nouns(spark, sf001, path)
    nouns = noun_model.noun_lemmas(spark.read.parquet(f"{sf001}/lexicon_entries.parquet"), "elex")
    assert same(noun_model.classify_nouns(nouns.where("NOT known"), path), got)  # the saved model gives the same answers
    hits = {(r.is_person, r.truth): r["count"] for r in got.join(nouns.select("lemma", F.col("is_person").alias("truth")), "lemma")
            .where("truth IS NOT NULL").groupBy("is_person", "truth").count().collect()}
    right = hits[True, True]
    assert 2 * right / (2 * right + hits.get((True, False), 0) + hits.get((False, True), 0)) >= 0.85


def test_new_words_by_hand(spark):
    tokens = spark.createDataFrame([(1, 0, 0, "Neuwort", " Neuwort ", "NN"), (1, 0, 0, "Neuwort", " Neuwort ", "NN"), (2, 0, 0, "Neuwort", "Neuwort", "NN"),
                                    (2, 0, 1, "alt", "alt", "ADJD"), (2, 0, 2, "und", "und", "KON"), (3, 0, 0, "x", None, "NN")], TOKENS)
    meta = spark.createDataFrame([(2, None, None, "t", dt.date(2020, 2, 1), dt.datetime(2024, 1, 1))], META)
    entries = spark.createDataFrame([(1, "alt\t", None, "ADJ", None, None, "elex"), (2, None, None, None, None, None, "elex")], LEXICON)
    assert [tuple(r) for r in lexicon.new_word_candidates(entries, tokens, meta).collect()] == [("Neuwort", 2, 2, dt.date(2020, 2, 1), dt.date(2020, 2, 1))]


# Vectors -------------------------------------------------------------------------------------------

def test_usage_change_equals_numpy(spark, sf001):
    first, second = (vector_jobs.model_vectors(spark, sf001, m) for m in vector_jobs.PERIODS)
    got = {r.word: r for r in vectors.usage_change(first, second).collect()}
    models = [{r.word: np.array(r.vector) for r in m.collect() if any(r.vector)} for m in (first, second)]
    words = sorted(set(models[0]) & set(models[1]))
    cosines = []
    for m in models:
        x = np.array([m[w] for w in words])
        x /= np.linalg.norm(x, axis=1)[:, None]
        cosines.append(x @ x.T)
    assert set(got) == set(words)
    for i, word in enumerate(words):
        near = [{j for j in sorted((j for j in range(len(words)) if j != i), key=lambda j: (-c[i, j], words[j]))[:10]} for c in cosines]
        members = sorted(near[0] | near[1])
        u, v = (c[i, members] for c in cosines)
        assert got[word].stability == pytest.approx(u @ v / np.linalg.norm(u) / np.linalg.norm(v), abs=1e-9)
        assert got[word].neighbours_kept == len(near[0] & near[1])
    swapped = {r.word: r for r in vectors.usage_change(second, first).collect()}
    assert all(swapped[w].stability == pytest.approx(got[w].stability, abs=1e-12) and swapped[w].neighbours_kept == got[w].neighbours_kept for w in words)
    [alone] = vector_jobs.usage_change(spark, sf001, words[5]).collect()
    assert alone.stability == pytest.approx(got[words[5]].stability) and alone.neighbours_kept == got[words[5]].neighbours_kept
    with pytest.raises(ValueError):
        vector_jobs.usage_change(spark, sf001, "no such word")


# Written tables --------------------------------------------------------------------------------------


def test_replaced_tables_hold_one_run(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "name string, n int")
    for _ in range(2):
        assert same(replace_table(df, f"{scratch}/t", ("n",)), df)
    assert same(replace_table(df.limit(0), f"{scratch}/t"), df.limit(0))
