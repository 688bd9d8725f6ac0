"""Jobs over the daily n-gram index: searches, series transforms and the weekly trend.

Each job takes a session and the folder holding the input tables and returns
one lazy DataFrame; nothing is collected to the driver. Searches read the
written index, whose partitions are pruned by n and year; the first job that
needs it builds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wortwerk.functions import dates
from wortwerk.operators import corpus as corpus_ops
from wortwerk.operators import ngrams, series
from wortwerk.operators.phrases import recurring_phrases as find_recurring_phrases
from wortwerk.operators.requests import answer_requests
from wortwerk.operators.search import Layer, SearchItem, explain_plan, search, search_by_year, word_surges
from wortwerk.plans import derived
from wortwerk.sources.states import replace_table, replace_tables
from wortwerk.sources.tables import read_table


def _index_and_norms(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return derived.ngram_index(spark, base), derived.norms(spark, base)


# Search parameters of the example jobs.
SIMPLE_ITEMS = [SearchItem(0, Layer.WORD, "die"), SearchItem(1, Layer.POS, "NN")]
ADVANCED_ITEMS = [SearchItem(0, Layer.WORD, "in"), SearchItem(0, Layer.POS, "APPR"), SearchItem(2, Layer.POS, "NN")]
WILDCARD_ITEMS = [SearchItem(0, Layer.WORD, "die"), SearchItem(1, Layer.WORD, "*erin")]
TAG_TRIGRAM = ["APPR", "ADJA", "NN"]


def load_corpus(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean tokens, the sentences and a report of their gaps, and return the tokens.

    There is one row per token position, with NFC and trimmed text and a flag for sentences that have text.
    """
    inputs = ("corpus_tokens", "corpus_sentences", "text_meta")
    tokens, sentences, meta = (read_table(spark, base, name) for name in inputs)
    out = out_dir or derived.derived_path(spark, base, "corpus", inputs)
    clean = replace_table(corpus_ops.load_corpus(tokens, sentences), f"{out}/tokens")
    replace_tables({"sentences": corpus_ops.distinct_sentences(sentences), "report": corpus_ops.corpus_report(clean, meta)}, out)
    return clean


def corpus_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Tokens whose sentence has no text, and documents without metadata."""
    tokens, sentences, meta = (read_table(spark, base, name) for name in ("corpus_tokens", "corpus_sentences", "text_meta"))
    return corpus_ops.corpus_report(corpus_ops.load_corpus(tokens, sentences), meta)


def build_ngram_index(spark: SparkSession, base: str) -> DataFrame:
    """Write the daily n-gram index in partitions of n and year, replacing an earlier one."""
    return derived.ngram_index(spark, base, again=True)


def build_norms(spark: SparkSession, base: str) -> DataFrame:
    """Write the daily n-gram totals, replacing earlier ones."""
    return derived.norms(spark, base, again=True)


def build_form_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Write each form's lemma and tag per year, replacing an earlier table."""
    return derived.form_lookup(spark, base, again=True)


def search_simple(spark: SparkSession, base: str) -> DataFrame:
    """Bigrams 'die' + a noun, daily, with per-million rates."""
    index, norms = _index_and_norms(spark, base)
    return search(index, norms, 2, SIMPLE_ITEMS)


def search_advanced(spark: SparkSession, base: str) -> DataFrame:
    """Trigrams 'in'/APPR, any token, a noun."""
    index, norms = _index_and_norms(spark, base)
    return search(index, norms, 3, ADVANCED_ITEMS)


def search_wildcard(spark: SparkSession, base: str) -> DataFrame:
    """Bigrams 'die' + a form ending in 'erin'."""
    index, norms = _index_and_norms(spark, base)
    return search(index, norms, 2, WILDCARD_ITEMS)


def tag_trigram_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily merged trend of all trigrams tagged preposition, adjective, noun."""
    index, norms = _index_and_norms(spark, base)
    items = [SearchItem(i, Layer.POS, t) for i, t in enumerate(TAG_TRIGRAM)]
    return series.merge_series(search(index, norms, 3, items), norms, 3)


def answer_search_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every recorded search of the n-gram service, answered from the written index."""
    return answer_requests(read_table(spark, base, "api_payloads"), derived.ngram_index(spark, base), derived.norms(spark, base))


def granulate(spark: SparkSession, base: str) -> DataFrame:
    return series.granulate(search_simple(spark, base), "month")


def granulate_custom(spark: SparkSession, base: str) -> DataFrame:
    """Roll-up with a caller-supplied bucket: 1st or 16th of the month."""
    return series.granulate(search_simple(spark, base), dates.half_month)


def merge_series(spark: SparkSession, base: str) -> DataFrame:
    index, norms = _index_and_norms(spark, base)
    return series.merge_series(search(index, norms, 2, WILDCARD_ITEMS), norms, 2)


def moving_average(spark: SparkSession, base: str) -> DataFrame:
    return series.moving_average(granulate(spark, base), 3, order_col="bucket")


def top_series(spark: SparkSession, base: str) -> DataFrame:
    return series.top_series(search_wildcard(spark, base), 5)


def series_head(spark: SparkSession, base: str) -> DataFrame:
    return series.series_head(search_simple(spark, base), 10)


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    return series.distinct_values(search_wildcard(spark, base), "ngram")


def flow_edges(spark: SparkSession, base: str) -> DataFrame:
    return series.flow_edges(search_advanced(spark, base), 3)


def flow_nodes(spark: SparkSession, base: str) -> DataFrame:
    return series.flow_nodes(search_advanced(spark, base), 3)


def calendar_grid(spark: SparkSession, base: str) -> DataFrame:
    return series.calendar_grid(search_simple(spark, base))


def available_years(spark: SparkSession, base: str) -> DataFrame:
    return ngrams.available_years(derived.norms(spark, base))


def date_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Week, month, quarter, year and 30-day-quarter starts of every date with data."""
    days = derived.norms(spark, base).where(F.col("n") == 1).select("date").distinct()
    d = F.col("date")
    return days.select("date", dates.week(d).alias("week"), dates.month(d).alias("month"),
                       dates.quarter(d).alias("quarter"), dates.year(d).alias("year"),
                       dates.quarter_30day(d).alias("quarter_30day"))


def search_all_years(spark: SparkSession, base: str) -> DataFrame:
    """The 'die' + noun search year by year, focus year 2021 first."""
    index, norms = _index_and_norms(spark, base)
    years = ngrams.available_years(norms)
    return search_by_year(search(index, norms, 2, SIMPLE_ITEMS), years, 2021)


def lookup_forms(spark: SparkSession, base: str) -> DataFrame:
    """Lemma and tag, for 2021, of the second word forms found by the wildcard search."""
    forms = search_wildcard(spark, base).select(F.split("ngram", " ")[1].alias("word"))
    return series.lookup_forms(forms, derived.form_lookup(spark, base), 2021)


def annotate_ngrams(spark: SparkSession, base: str) -> DataFrame:
    return series.annotate_ngrams(search_simple(spark, base), derived.form_lookup(spark, base), 2021, "lemma")


def weekly_smoothed_trend(spark: SparkSession, base: str) -> DataFrame:
    """Weekly, smoothed per-million trends of the five most frequent forms ending in 'ung'.

    unigram search '*ung' -> per-million rates -> weekly sums -> 4-row trailing
    mean -> the five forms with the largest smoothed total.
    """
    index, norms = _index_and_norms(spark, base)
    daily = search(index, norms, 1, [SearchItem(0, Layer.WORD, "*ung")])
    weekly = series.granulate(daily, "week")
    smoothed = series.moving_average(weekly, 4, order_col="bucket")
    top = series.top_series(smoothed, 5, value_col="freq")
    return top.select("ngram", F.col("bucket").alias("week"), "freq", "ppm")


def weekly_word_surges(spark: SparkSession, base: str) -> DataFrame:
    """Forms that suddenly gain ground, from the written index."""
    return word_surges(derived.ngram_index(spark, base))


def explain_search_plan(spark: SparkSession, base: str) -> DataFrame:
    """The plan of the search for 'in', any token and a noun, to check what it reads and where its conditions apply."""
    return explain_plan(search_advanced(spark, base))


def recurring_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Word sequences that recur anywhere in the corpus, at their full length."""
    return find_recurring_phrases(read_table(spark, base, "corpus_tokens"))
