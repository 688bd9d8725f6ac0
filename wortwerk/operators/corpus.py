"""The annotated corpus: cleaned tokens, sentence arrays and document dates.

Tokens arrive with whole documents delivered twice. Rows equal in
(doc_id, sent_id, tok_idx) are copies, so every operator here counts a token
position once. The sentence is the unit of work: it bounds n-grams and
co-occurrences and has a bounded size, so grouping by (doc_id, sent_id) never
concentrates a hot document in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortwerk.functions.text import clean_form, clean_text
from wortwerk.operators.common import broadcast_if_small

TOKEN_KEY = ["doc_id", "sent_id", "tok_idx"]
SENTENCE_KEY = ["doc_id", "sent_id"]
MOST_DATES = 3_000_000      # documents whose dates are broadcast, some 60 bytes each; more are joined by a shuffle


def distinct_tokens(tokens: DataFrame) -> DataFrame:
    """One row per token position.

    Sentences are brought together before copies are dropped. Few rows are copies, so dropping them any earlier would only
    sort the table once more, and what follows per sentence needs no further shuffle.
    """
    return tokens.repartition(*SENTENCE_KEY).distinct()


def tokens_once(tokens: DataFrame) -> DataFrame:
    """One row per token position, left where it is read; only documents that hold copies are shuffled to drop them.

    To find these documents, positions are marked as bits, 64 to a row: copies make more rows than marks.
    """
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("tok_idx", F.lit(64)))
    marked = (tokens.groupBy(*SENTENCE_KEY, F.shiftright("tok_idx", 6).alias("part"))
              .agg(F.coalesce(F.bit_count(F.bit_or(mark)), F.lit(0)).alias("marks"), F.count(F.lit(1)).alias("rows")))
    copied = broadcast_if_small(marked.where("rows > marks").select("doc_id").distinct().checkpoint(), MOST_DATES)
    return (tokens.join(copied, "doc_id", "left_anti")
            .unionByName(distinct_tokens(tokens.join(copied, "doc_id", "left_semi"))))


def load_corpus(tokens: DataFrame, sentences: DataFrame) -> DataFrame:
    """One clean row per token position with ``has_text`` for sentences that have text.

    word and lemma are NFC and trimmed (case kept; null lemma stays null).
    """
    clean = (distinct_tokens(tokens)
             .select("doc_id", "sent_id", "tok_idx",
                     clean_text(F.col("word")).alias("word"),
                     clean_text(F.col("lemma")).alias("lemma"),
                     "pos"))
    with_text = sentences.select(*SENTENCE_KEY).dropDuplicates(SENTENCE_KEY).withColumn("has_text", F.lit(True))
    return (clean.join(with_text, SENTENCE_KEY, "left")
            .select("doc_id", "sent_id", "tok_idx", "word", "lemma", "pos",
                    F.coalesce(F.col("has_text"), F.lit(False)).alias("has_text")))


def distinct_sentences(sentences: DataFrame) -> DataFrame:
    """Sentence texts with twice-delivered copies removed."""
    return sentences.dropDuplicates(SENTENCE_KEY)


def corpus_report(tokens: DataFrame, meta: DataFrame) -> DataFrame:
    """Data-quality counts of a cleaned corpus (from ``load_corpus``) as (check, value) rows.

    ``tokens_without_text``: token rows whose sentence has no text row;
    ``documents_without_metadata``: documents with tokens but no metadata row.
    """
    no_text = tokens.where(~F.col("has_text")).agg(F.count(F.lit(1)).alias("value")) \
        .select(F.lit("tokens_without_text").alias("check"), "value")
    docs = tokens.select("doc_id").distinct()
    no_meta = docs.join(meta.select("doc_id").distinct(), "doc_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("value")) \
        .select(F.lit("documents_without_metadata").alias("check"), "value")
    return no_text.unionByName(no_meta)


def latest_meta(meta: DataFrame) -> DataFrame:
    """The metadata row with the latest ``ingested_at`` per document (one row per doc_id)."""
    cols = [c for c in meta.columns if c != "doc_id"]
    latest = meta.groupBy("doc_id").agg(F.max_by(F.struct(*cols), F.col("ingested_at")).alias("m"))
    return latest.select("doc_id", *[F.col("m")[c].alias(c) for c in cols])


def document_dates(meta: DataFrame) -> DataFrame:
    """(doc_id, date) of dated documents: pub_date of the latest metadata row, when not null."""
    latest = meta.groupBy("doc_id").agg(F.max_by("pub_date", "ingested_at").alias("date"))
    return latest.where(F.col("date").isNotNull())


def sentence_arrays(tokens: DataFrame, lower: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One row per sentence with its tokens as an array sorted by ``tok_idx``.

    Copies are removed inside the same aggregation (identical structs collapse
    in ``collect_set``), so deduplication and sentence assembly share one shuffle.
    ``form`` is NFC, trimmed and, with ``lower``, lower-cased; ``lemma`` likewise;
    ``tag`` as given. ``keep`` names columns that are the same for all tokens of a document.
    """
    form = clean_form if lower else clean_text
    # The normaliser is a reflective call, which Spark treats as non-deterministic,
    # so it runs in a projection ahead of the aggregation.
    tok = F.struct(F.col("tok_idx"), form(F.col("word")).alias("form"),
                   form(F.col("lemma")).alias("lemma"), F.col("pos").alias("tag"))
    return (tokens.select(*SENTENCE_KEY, *keep, tok.alias("tok"))
            .groupBy(*SENTENCE_KEY, *keep)
            .agg(F.array_sort(F.collect_set("tok")).alias("toks")))


def dated_sentences(tokens: DataFrame, meta: DataFrame, lower: bool = True) -> DataFrame:
    """Sentence arrays of dated documents, with the document's date."""
    return sentence_arrays(tokens, lower).join(document_dates(meta), "doc_id", "inner")


def clean_tokens(tokens: DataFrame, lower: bool = False) -> DataFrame:
    """Distinct token positions with NFC, trimmed word and lemma (optionally lower-cased)."""
    form = clean_form if lower else clean_text
    return (distinct_tokens(tokens)
            .select("doc_id", "sent_id", "tok_idx", form(F.col("word")).alias("word"),
                    form(F.col("lemma")).alias("lemma"), "pos"))
