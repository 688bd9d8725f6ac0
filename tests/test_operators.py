"""Hand-computed cases for operator edge semantics, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wortwerk.functions import dates
from wortwerk.functions.text import clean_text, wildcard_to_like
from wortwerk.operators import  lexicon, series, slices, vectors
from wortwerk.operators.search import normalize_ppm
from wortwerk.sources import registry
from wortwerk.sources.vectors import load_word_vectors

D = dt.date


def test_ppm_division_guards(spark):
    s = spark.createDataFrame([("a", D(2024, 1, 1), 5), ("a", D(2024, 1, 2), 5), ("a", D(2024, 1, 3), 5)],
                              "ngram string, date date, freq long")
    norms = spark.createDataFrame([(1, D(2024, 1, 1), 2_000_000), (1, D(2024, 1, 2), 0)],
                                  "n int, date date, total long")
    got = {r.date: r.ppm for r in normalize_ppm(s, norms, 1).collect()}
    assert got == {D(2024, 1, 1): 2.5, D(2024, 1, 2): 0.0, D(2024, 1, 3): 0.0}


def test_granulate_sums_daily_rates(spark):
    s = spark.createDataFrame([("a", D(2024, 1, 8), 1, 1.0), ("a", D(2024, 1, 9), 1, 2.0), ("a", None, 3, 1.0)],
                              "ngram string, date date, freq long, ppm double")
    rows = series.granulate(s, "week").collect()
    assert [(r.bucket, r.freq, r.ppm) for r in rows] == [(D(2024, 1, 8), 2, 3.0)]


def test_date_buckets(spark):
    df = spark.createDataFrame([(D(2024, 1, 7),), (D(2024, 1, 8),), (D(2023, 2, 15),), (D(2023, 3, 15),),
                                (D(2024, 3, 15),)], "d date")
    d = F.col("d")
    rows = df.select(dates.week(d).alias("w"), dates.quarter(d).alias("q"), dates.quarter_30day(d).alias("q30")).collect()
    assert [r.w for r in rows[:2]] == [D(2024, 1, 1), D(2024, 1, 8)]
    assert [r.q for r in rows[2:]] == [D(2023, 1, 1), D(2023, 1, 1), D(2024, 1, 1)]
    assert [r.q30 for r in rows[2:]] == [D(2023, 1, 2), D(2022, 12, 31), D(2024, 1, 1)]


def test_merge_series_recomputes_rate(spark):
    s = spark.createDataFrame([("x y", D(2024, 1, 1), 3, 0.0), ("x z", D(2024, 1, 1), 1, 0.0)],
                              "ngram string, date date, freq long, ppm double")
    norms = spark.createDataFrame([(1, D(2024, 1, 1), 1_000_000), (2, D(2024, 1, 1), 800_000)],
                                  "n int, date date, total long")
    assert [(r.ngram, r.freq, r.ppm) for r in series.merge_series(s, norms, 2).collect()] == [("All", 4, 5.0)]
    assert series.merge_series(s, norms, 2, norm_n=1).collect()[0].ppm == 4.0


def test_moving_average_counts_rows(spark):
    s = spark.createDataFrame([("a", D(2024, 1, 1), 2, 2.0), ("a", D(2024, 1, 2), 4, 4.0),
                               ("a", D(2024, 1, 20), 9, 9.0)], "ngram string, date date, freq long, ppm double")
    got = [r.freq for r in series.moving_average(s, 2).orderBy("date").collect()]
    assert got == [2.0, 3.0, 6.5]
    assert series.moving_average(s, 1) is s


def test_flow_graph(spark):
    s = spark.createDataFrame([("a b a", D(2024, 1, 1), 1, 2.0), ("a b c", D(2024, 1, 2), 1, 1.0),
                               ("a b", D(2024, 1, 1), 1, 9.0)], "ngram string, date date, freq long, ppm double")
    edges = {(r.source, r.target): r.weight for r in series.flow_edges(s, 3).collect()}
    assert edges == {("a", "b"): 3.0, ("b", "a"): 2.0, ("b", "c"): 1.0}
    nodes = {r.label: r.node_id for r in series.flow_nodes(s, 3).collect()}
    assert nodes == {"a": 0, "b": 1, "c": 2}
    with pytest.raises(ValueError):
        series.flow_edges(s, 4)


def test_annotate_keeps_unknown_tokens(spark):
    s = spark.createDataFrame([("sagte xyz", D(2021, 1, 1), 1, 1.0)], "ngram string, date date, freq long, ppm double")
    lk = spark.createDataFrame([(2021, "sagte", "sagen", "VVFIN")], "year int, word string, lemma string, pos string")
    assert series.annotate_ngrams(s, lk, 2021).collect()[0].lemma == "sagen xyz"


def test_top_series_ties_by_name(spark):
    s = spark.createDataFrame([(n, D(2024, 1, 1), f, 0.0) for n, f in [("b", 2), ("a", 2), ("c", 1)]],
                              "ngram string, date date, freq long, ppm double")
    assert sorted(r.ngram for r in series.top_series(s, 2).collect()) == ["a", "b"]


def test_calendar_grid_covers_year(spark):
    s = spark.createDataFrame([("a", D(2024, 1, 2), 1, 5.0)], "ngram string, date date, freq long, ppm double")
    grid = series.calendar_grid(s).collect()
    assert len(grid) == 366
    jan1 = [r for r in grid if r.date == D(2024, 1, 1)][0]
    assert (jan1.week, jan1.weekday, jan1.ppm) == (0, 0, 0.0)
    assert [r.ppm for r in grid if r.date == D(2024, 1, 2)] == [5.0]


def test_collocates_turned_to_query(spark):
    c = spark.createDataFrame([("s", "Ehe", "Recht", 2, 1.5), ("s", "Alle", "Ehe", 3, 2.5)],
                              "slice string, word string, partner string, freq long, significance double")
    got = sorted((r.word, r.partner) for r in slices.collocates_of(c, "Ehe").collect())
    assert got == [("Ehe", "Alle"), ("Ehe", "Recht")]


def test_frequency_timeline_drops_undated(spark):
    f = spark.createDataFrame([("1", "x", 9.0), ("1999", "x", 1.0), ("1999", "x", 2.0)],
                              "slice string, lemma string, rel_freq double")
    assert [(r.period, r.rel_freq) for r in slices.frequency_timeline(f, "lemma", "x").collect()] == [("1999", 3.0)]


def test_basic_stats_values_as_integers(spark):
    b = spark.createDataFrame([("c", "s", "tokens", "12.0"), ("c", "s", "sentences", "3"), ("c", "s", "other", "1")],
                              "slicing string, slice string, param string, value string")
    assert sorted((r.param, r.value) for r in slices.basic_stats_select(b).collect()) == [("sentences", 3), ("tokens", 12)]


def test_source_scope_wraps_query(spark):
    lex = spark.createDataFrame([(1, "Berg", "a"), (2, "Berg", "b"), (3, "Tal", "b")],
                                "entry_id long, lemma string, source string")
    got = lexicon.search(lex, lexicon.field_is("lemma", "Berg"), ["a", "b"]).collect()
    assert sorted(r.entry_id for r in got) == [1, 2]
    with pytest.raises(ValueError):
        lexicon.source_scope([])
    with pytest.raises(TypeError):
        lexicon.source_scope(3)


def test_definition_word_bounds(spark):
    df = spark.createDataFrame([("eine Person",), ("Personal",), ("PERSON.",), (None,)], "definition string")
    got = [r.definition for r in df.where(F.coalesce(lexicon.definition_has_word("Person"), F.lit(False))).collect()]
    assert got == ["eine Person", "PERSON."]


def test_wildcard_escapes_like_characters(spark):
    assert wildcard_to_like("*er_in%") == "%er\\_in\\%"
    df = spark.createDataFrame([("a_b",), ("axb",)], "w string")
    from wortwerk.functions.text import token_matches
    assert [r.w for r in df.where(token_matches(F.col("w"), "a_*")).collect()] == ["a_b"]


def test_clean_text_nfc_and_trim(spark):
    df = spark.createDataFrame([("Ärztin \t",), (None,), ("Å",)], "w string")
    assert [r.c for r in df.select(clean_text(F.col("w")).alias("c")).collect()] == ["Ärztin", None, "Å"]


def test_vector_reader_drops_bad_lines(spark):
    # Made up for the test: a header, a good line, a short line, and a later duplicate word.
    lines = spark.createDataFrame([("m", 0, "3 2"), ("m", 1, "a 1 0\r"), ("m", 2, "b 1"), ("m", 3, "c 0 1 "),
                                   ("m", 4, "a 0 1e0")], "model string, line_no long, line string")
    got = {r.word: r.vector for r in load_word_vectors(lines).collect()}
    assert got == {"a": [0.0, 1.0], "c": [0.0, 1.0]}


def test_cosine_cases(spark):
    v = spark.createDataFrame([("x", [1.0, 0.0]), ("y", [0.0, 1.0]), ("z", [1.0, 1.0]), ("o", [0.0, 0.0])],
                              "word string, vector array<double>")
    got = {r.word: r.similarity for r in vectors.similarity_to(v, "x").collect()}
    assert got["x"] == pytest.approx(1.0) and got["y"] == 0.0 and got["o"] == 0.0
    assert got["z"] == pytest.approx(0.707107, abs=1e-6)


def test_registry_last_duplicate_wins(spark):
    # Made up for the test: ids x, empty and x again; the last x lacks a title.
    body = ('{"resources": [{"id": "x", "title": {"de": "eins"}}, {"id": ""}, '
            '{"id": "x", "endpoint": {"url": "u"}}]}')
    s = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)], "snapshot_id long, fetched_at timestamp, body string")
    rows = registry.flatten_resources(s).collect()
    assert [(r.resource_id, r.endpoint, r.name) for r in rows] == [("x", "u", None)]
