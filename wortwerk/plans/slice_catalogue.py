"""Jobs that build and query the sliced corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wortwerk.operators import lexicon as lex
from wortwerk.operators import slices
from wortwerk.operators.corpus import dated_sentences, latest_meta
from wortwerk.operators.metadata import join_metadata as join_metadata_op
from wortwerk.operators.ngrams import ngram_index_from_sentences, norms_from_sentences
from wortwerk.operators.search import search
from wortwerk.plans import derived
from wortwerk.plans.trends import SIMPLE_ITEMS
from wortwerk.session import scratch_path
from wortwerk.sources.states import replace_table
from wortwerk.sources.tables import read_table

COLLOCATION_QUERY = "die"


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base, "corpus_tokens"), read_table(spark, base, "text_meta"),
            read_table(spark, base, "source_info"))


def _stored_frequencies(spark: SparkSession, base: str, slicing: str) -> DataFrame:
    return derived.frequencies(spark, base).where(F.col("slicing") == slicing)


def slice_corpus(spark: SparkSession, base: str) -> DataFrame:
    return slices.slice_corpus(*_inputs(spark, base))


def build_doc_sizes(spark: SparkSession, base: str) -> DataFrame:
    return slices.build_doc_sizes(read_table(spark, base, "corpus_tokens"))


def build_basic_stats(spark: SparkSession, base: str) -> DataFrame:
    return slices.build_basic_stats(*_inputs(spark, base))


def build_frequencies(spark: SparkSession, base: str, slicings=slices.SLICINGS) -> DataFrame:
    tokens, meta, cat = _inputs(spark, base)
    return slices.build_frequencies(tokens, meta, cat, slicings)


def build_ngrams(spark: SparkSession, base: str, ns=(3, 5, 7), slicings=slices.SLICINGS) -> DataFrame:
    tokens, meta, cat = _inputs(spark, base)
    return slices.build_ngrams(tokens, meta, cat, ns, slicings)


def build_cooccurrences(spark: SparkSession, base: str, slicings=slices.SLICINGS) -> DataFrame:
    tokens, meta, cat = _inputs(spark, base)
    return slices.build_cooccurrences(tokens, meta, cat, slicings=slicings)


def basic_stats_select(spark: SparkSession, base: str) -> DataFrame:
    tokens, meta, cat = _inputs(spark, base)
    basic = slices.build_basic_stats(tokens, meta, cat, ("corpus",))
    return slices.basic_stats_select(basic).select("slice", "param", "value")


def layer_filter(spark: SparkSession, base: str) -> DataFrame:
    freqs = _stored_frequencies(spark, base, "country")
    return slices.layer_filter(freqs, "pos", "NN").select("slice", "word", "lemma", "rel_freq")


def frequency_timeline(spark: SparkSession, base: str) -> DataFrame:
    return slices.frequency_timeline(_stored_frequencies(spark, base, "time"), "lemma", "die")


def top_words_per_slice(spark: SparkSession, base: str) -> DataFrame:
    return slices.top_words_per_slice(_stored_frequencies(spark, base, "country"), "NN", 5)


def top_ngrams_per_slice(spark: SparkSession, base: str) -> DataFrame:
    return slices.top_ngrams_per_slice(derived.slice_ngrams(spark, base, 3, "country"), 10)


def top_heptagrams_per_slice(spark: SparkSession, base: str) -> DataFrame:
    return slices.top_ngrams_per_slice(derived.slice_ngrams(spark, base, 7, "time_corpus"), 10)


def collocates_of(spark: SparkSession, base: str) -> DataFrame:
    return slices.query_collocates(*_inputs(spark, base), COLLOCATION_QUERY, slicings=("audience",))


def top_collocates_per_slice(spark: SparkSession, base: str) -> DataFrame:
    return slices.top_collocates_per_slice(collocates_of(spark, base), 5) \
        .select("slice", "word", "partner", "freq", "significance", "rank")


def collocate_cloud(spark: SparkSession, base: str) -> DataFrame:
    return slices.collocate_cloud(collocates_of(spark, base))


def reduce_to_query_terms(spark: SparkSession, base: str) -> DataFrame:
    """Trigrams of the time-by-corpus slices that hold a feminine person noun of the dictionary."""
    terms = lex.search(read_table(spark, base, "lexicon_entries"), lex.feminine_person_query(), "elex") \
        .select(F.col("lemma").alias("term")).distinct()
    grams = derived.slice_ngrams(spark, base, 3, "time_corpus")
    return slices.reduce_to_query_terms(grams, terms)


def join_metadata(spark: SparkSession, base: str) -> DataFrame:
    return join_metadata_op(read_table(spark, base, "text_meta"), read_table(spark, base, "text_size"),
                            read_table(spark, base, "source_info"))


def build_slice_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the whole slice catalogue below ``out_dir`` and return its table of contents.

    Tables: basic, frequencies, cooc (partitioned by slicing) and ngrams
    (partitioned by slicing and n). The returned rows list (table, slicing, rows).
    """
    out = (out_dir or scratch_path(spark, "slice_catalogue")).rstrip("/")
    tokens, meta, cat = _inputs(spark, base)
    tables = {
        "basic": (slices.build_basic_stats(tokens, meta, cat), ("slicing",)),
        "frequencies": (slices.build_frequencies(tokens, meta, cat), ("slicing",)),
        "cooc": (slices.build_cooccurrences(tokens, meta, cat), ("slicing",)),
        "ngrams": (slices.build_ngrams(tokens, meta, cat), ("slicing", "n")),
    }
    contents = None
    for name, (df, parts) in tables.items():
        written = (replace_table(df, f"{out}/{name}", parts).groupBy("slicing")
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("table"), "slicing", "rows"))
        contents = written if contents is None else contents.unionByName(written)
    return contents


def latest_document_meta(spark: SparkSession, base: str) -> DataFrame:
    return latest_meta(read_table(spark, base, "text_meta"))


def slice_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Words typical of each slice, from the written frequency table."""
    return slices.slice_keywords(derived.frequencies(spark, base).where(F.col("slicing") != "all"))


def slice_ngram_search(spark: SparkSession, base: str) -> DataFrame:
    """'die' + noun in the texts for young readers."""
    tokens, meta, cat = _inputs(spark, base)
    chosen = slices.slice_corpus(tokens, meta, cat, ("audience",)).where(F.col("slice") == "jugend")
    sentences = dated_sentences(tokens.join(chosen, "doc_id", "left_semi"), meta)
    return search(ngram_index_from_sentences(sentences, (2,)), norms_from_sentences(sentences, (2,)), 2, SIMPLE_ITEMS)


def slice_distances(spark: SparkSession, base: str) -> DataFrame:
    """How far apart the vocabularies of any two slices lie, from the written frequency table."""
    return slices.slice_distances(derived.frequencies(spark, base))
