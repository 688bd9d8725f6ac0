"""Women and men in the corpus, counted by lists of feminine and masculine person nouns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortwerk.functions.text import clean_text
from wortwerk.operators.common import broadcast_if_small
from wortwerk.operators.corpus import SENTENCE_KEY, TOKEN_KEY, document_dates

GENDERS = ("feminine", "masculine")


def person_tokens(nouns: DataFrame, tokens: DataFrame) -> DataFrame:
    """(doc_id, sent_id, tok_idx, gender) of the tokens whose lemma is one of ``nouns`` (lemma, gender).

    Lemmas are compared in NFC and trimmed, case kept. Only hits are freed of repeated deliveries, so the token table
    itself isn't shuffled while the list is short.
    """
    cleaned = tokens.select(*TOKEN_KEY, clean_text("lemma").alias("lemma"))
    return cleaned.join(broadcast_if_small(nouns), "lemma").select(*TOKEN_KEY, "gender").dropDuplicates([*TOKEN_KEY, "gender"])


def person_mentions(nouns: DataFrame, tokens: DataFrame, meta: DataFrame, norms: DataFrame) -> DataFrame:
    """(year, gender, mentions, documents, ppm): two rows for each year that has dated tokens, also without mentions.

    ``norms`` gives the number of dated tokens per day, so the rates need no further pass over the tokens.
    """
    found = (person_tokens(nouns, tokens).join(document_dates(meta), "doc_id")
             .groupBy(F.year("date").alias("year"), "gender", "doc_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("year", "gender").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("documents")))
    grid = (norms.where(F.col("n") == 1).groupBy(F.year("date").alias("year")).agg(F.sum("total").alias("tokens"))
            .withColumn("gender", F.explode(F.array(*map(F.lit, GENDERS)))))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("mentions", "documents")]
    return (grid.join(found, ["year", "gender"], "left").select("year", "gender", *counts, "tokens")
            .select("year", "gender", "mentions", "documents", (F.col("mentions") / F.col("tokens") * 1e6).alias("ppm")))


def person_attributes(nouns: DataFrame, tokens: DataFrame) -> DataFrame:
    """Adjectives directly before feminine and masculine person nouns, with their rates per 1,000 mentions."""
    mentions = person_tokens(nouns, tokens).checkpoint()
    adjectives = (tokens.where(F.col("pos") == "ADJA").select("doc_id", "sent_id", (F.col("tok_idx") + 1).alias("tok_idx"), clean_text("lemma").alias("attribute"))
                  .where("attribute <> ''").dropDuplicates(TOKEN_KEY))
    of = {g: F.count_if(F.col("gender") == g).alias(g) for g in GENDERS}
    counts = mentions.join(adjectives, TOKEN_KEY).groupBy("attribute").agg(*of.values())
    # A single row of totals: a bounded broadcast.
    totals = mentions.agg(*(of[g].alias(f"all_{g}") for g in GENDERS))
    rates = [F.when(F.col(f"all_{g}") > 0, F.col(g) * 1000 / F.col(f"all_{g}")).otherwise(0.0).alias(f"{g}_rate") for g in GENDERS]
    return counts.join(F.broadcast(totals)).select("attribute", *GENDERS, *rates)


def labelled_sentences(nouns: DataFrame, tokens: DataFrame) -> DataFrame:
    """(doc_id, sent_id, words, labels) of each sentence with a person noun; a label is 1 for such a noun, else 0.

    Words are in NFC and trimmed, in reading order, punctuation included. A word left empty keeps its place.
    """
    found = person_tokens(nouns, tokens).groupBy(*SENTENCE_KEY).agg(F.collect_set("tok_idx").alias("places"))
    token = F.struct("tok_idx", clean_text("word").alias("word"), F.array_contains("places", F.col("tok_idx")).cast("int").alias("label"))
    sentences = (tokens.join(found, SENTENCE_KEY).select(*SENTENCE_KEY, token.alias("token"))
                 .groupBy(*SENTENCE_KEY).agg(F.array_sort(F.collect_set("token")).alias("tokens")))
    return sentences.select(*SENTENCE_KEY, F.col("tokens.word").alias("words"), F.col("tokens.label").alias("labels"))
