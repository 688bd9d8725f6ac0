"""The daily n-gram index, its norms and the form lookup table.

An n-gram is n tokens of one sentence with consecutive ``tok_idx``;
punctuation counts as a token and n-grams never cross sentences. Filters on n
and on the array columns run right after the n-grams are formed, before they
are counted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wortwerk.functions.text import clean_form
from wortwerk.operators.corpus import MOST_DATES, SENTENCE_KEY, clean_tokens, document_dates, sentence_arrays, tokens_once

INDEX_COLUMNS = ["n", "year", "date", "words", "lemmas", "tags", "freq"]
TASK_DOCUMENTS = 1_000      # documents whose n-grams one task counts, so that they fit its memory
DAY_DOCUMENTS = 20_000      # a day with more documents is counted by several tasks


def sentence_ngrams(sentences: DataFrame, n: int | Iterable[int], keep: Iterable[str] = ("date",)) -> DataFrame:
    """One row per n-gram occurrence of sentence arrays, with words, lemmas and tags arrays; ``n`` is one length or several."""
    keep, lengths = list(keep), [n] if isinstance(n, int) else list(n)
    last = F.get("idx", F.col("i") + F.col("n") - 1)  # null beyond the end of the sentence
    found = (sentences.select(*keep, *[F.col(f"toks.{c}").alias(name) for c, name in
                                       (("tok_idx", "idx"), ("form", "words"), ("lemma", "lemmas"), ("tag", "tags"))])
             .select("*", F.posexplode("idx").alias("i", "first"))
             .select("*", F.explode(F.array(*map(F.lit, lengths))).alias("n"))
             .where(last - F.col("first") == F.col("n") - 1))
    return found.select(*keep, "n", *[F.slice(c, F.col("i") + 1, F.col("n")).alias(c) for c in ("words", "lemmas", "tags")])


def ngram_index_from_sentences(sentences: DataFrame, ns: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """Aggregate dated sentence arrays into index rows."""
    return (sentence_ngrams(sentences, ns).groupBy("n", "date", "words", "lemmas", "tags")
            .agg(F.count(F.lit(1)).alias("freq"))
            .select("n", F.year("date").alias("year"), "date", "words", "lemmas", "tags", "freq"))


def build_ngram_index(tokens: DataFrame, meta: DataFrame, ns: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """Daily counts of 1-, 2- and 3-grams on the word-form, lemma and tag layers.

    Forms and lemmas are NFC, trimmed and lower-cased; tags as given. A
    document is dated by the pub_date of its latest metadata row; undated
    documents and documents without metadata are left out.

    Tokens are brought together by day, and a day's n-grams are counted where its tokens are. So only tokens are
    shuffled, not the n-grams, which take several times the space. Days with very many documents are too much for one
    task; their n-grams are shuffled.
    """
    dates = document_dates(meta)
    days = dates.groupBy("date").agg(F.count(F.lit(1)).alias("documents"))
    documents, most = days.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.max("documents"), F.lit(0))).first()
    tasks = documents // TASK_DOCUMENTS
    more = [tasks] if tasks > int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []

    def dated(chosen: DataFrame) -> DataFrame:
        return tokens.join(F.broadcast(chosen) if documents <= MOST_DATES else chosen, "doc_id")

    if most <= DAY_DOCUMENTS:
        return ngram_index_from_sentences(sentence_arrays(dated(dates).repartitionByRange(*more, "date"), keep=("date",)), ns)
    # At most one row for so many documents: a bounded broadcast.
    crowded = F.broadcast(days.where(F.col("documents") > DAY_DOCUMENTS).select("date"))
    by_day = dated(dates.join(crowded, "date", "left_anti")).repartitionByRange(*more, "date")
    others = dated(dates.join(crowded, "date", "left_semi"))
    return (ngram_index_from_sentences(sentence_arrays(by_day, keep=("date",)), ns)
            .unionByName(ngram_index_from_sentences(sentence_arrays(others, keep=("date",)), ns)))


def norms_from_sentences(sentences: DataFrame, ns: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """Daily n-gram totals of dated sentence arrays."""
    return norms_from_lengths(sentences.select("date", F.size("toks").alias("L")), ns)


def norms_from_lengths(lengths: DataFrame, ns: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """Daily n-gram totals: a sentence of L tokens adds max(L - n + 1, 0) for each n."""
    ns = list(ns)
    daily = lengths.groupBy("date").agg(
        *[F.sum(F.greatest(F.col("L") - (n - 1), F.lit(0))).cast("long").alias(f"t{n}") for n in ns])
    stacked = daily.select("date", F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), F.col(f"t{n}").alias("total")) for n in ns])).alias("x"))
    return (stacked.select(F.col("x.n").alias("n"), "date", F.col("x.total").alias("total"))
            .where(F.col("total") > 0))


def build_norms(tokens: DataFrame, meta: DataFrame, ns: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """Daily total number of n-grams per n: the denominator of every per-million rate.

    Only the lengths of sentences matter, so tokens are counted where they are read.
    """
    lengths = tokens_once(tokens).groupBy(*SENTENCE_KEY).agg(F.count(F.lit(1)).alias("L"))
    return norms_from_lengths(with_dates(lengths, meta), ns)


def with_dates(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """The rows of dated documents with their date; dates are broadcast unless there are very many."""
    dates = document_dates(meta)
    return rows.join(F.broadcast(dates) if meta.count() <= MOST_DATES else dates, "doc_id")


def dated_tokens(tokens: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct token positions of dated documents with lower-cased form and lemma."""
    return with_dates(clean_tokens(tokens, lower=True), meta)


def build_form_lookup(tokens: DataFrame, meta: DataFrame) -> DataFrame:
    """Per year and word form, its most frequent lemma and tag (ties: alphabetically smallest).

    Lemma and tag are chosen separately; each is null when all readings are null. Both come from one count of the
    readings, which are cleaned after they are counted and then brought together by form.
    """
    readings = (with_dates(tokens_once(tokens), meta).groupBy(F.year("date").alias("year"), "word", "lemma", "pos")
                .agg(F.count(F.lit(1)).alias("c")))
    clean = readings.select("year", clean_form("word").alias("word"), clean_form("lemma").alias("lemma"), "pos", "c").repartition("year", "word")
    layers = F.array(*[F.struct(F.lit(name).alias("layer"), F.col(name).alias("value")) for name in ("lemma", "pos")])
    counted = clean.select("year", "word", "c", F.inline(layers)).groupBy("year", "word", "layer", "value").agg(F.sum("c").alias("c"))

    def most_frequent(layer: str) -> Column:
        known = (F.col("layer") == layer) & F.col("value").isNotNull()
        return F.min_by("value", F.when(known, F.struct(-F.col("c"), F.col("value")))).alias(layer)

    return counted.groupBy("year", "word").agg(most_frequent("lemma"), most_frequent("pos"))


def available_years(norms: DataFrame) -> DataFrame:
    """Years that have data, newest first."""
    return (norms.where(F.col("n") == 1).select(F.year("date").alias("year")).distinct()
            .orderBy(F.col("year").desc()))


__all__ = ["build_ngram_index", "build_norms", "build_form_lookup", "available_years",
           "ngram_index_from_sentences", "norms_from_sentences", "sentence_ngrams", "dated_tokens", "INDEX_COLUMNS", "SENTENCE_KEY"]
