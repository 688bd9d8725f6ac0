"""Jobs from the dictionary to the corpus.

Feminine person nouns are found by a field query on the dictionary, their
masculine counterparts are derived by stem variants, and example sentences
for both come from the corpus. The request loops of a remote workflow become
joins: one probe join for all variants, one token join for all words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wortwerk.operators import concordance, derivation, noun_model, persons
from wortwerk.operators import lexicon as lex
from wortwerk.operators.patterns import Token, find_pattern
from wortwerk.plans import derived
from wortwerk.session import scratch_path
from wortwerk.sources.delimited import write_delimited
from wortwerk.sources.states import replace_table
from wortwerk.sources.tables import read_table

FEMININE_SOURCE = "elex"
REGEX_PATTERN = "[A-ZÄÖÜ][a-zäöüß]+erin"


def _lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lexicon_entries")


def feminine_entries(spark: SparkSession, base: str) -> DataFrame:
    return lex.search(_lexicon(spark, base), lex.feminine_person_query(), FEMININE_SOURCE)


def lexicon_search(spark: SparkSession, base: str) -> DataFrame:
    """Feminine person nouns of one dictionary: lemma *in, noun, person definition, feminine."""
    return feminine_entries(spark, base).select("entry_id", "lemma")


def lexicon_syllable_search(spark: SparkSession, base: str) -> DataFrame:
    return lex.search(_lexicon(spark, base), lex.last_syllable_in()).select("entry_id", "lemma", "segmentation")


def lexicon_regex_search(spark: SparkSession, base: str) -> DataFrame:
    return lex.search(_lexicon(spark, base), lex.lemma_matches_regex(REGEX_PATTERN)).select("entry_id", "lemma")


def lexicon_source_scope(spark: SparkSession, base: str) -> DataFrame:
    query = lex.field_is("lemma", "*in") | lex.field_is("gender", "Fem")
    return lex.search(_lexicon(spark, base), query, ["elex", "fachlex"]).select("entry_id", "lemma", "source")


def _labelled_queries():
    return {
        "lemma": lex.field_is("lemma", "*in"),
        "segmentation": lex.last_syllable_in(),
        "lemma_pos_definition_gender": lex.feminine_person_query(),
    }


def compare_queries(spark: SparkSession, base: str) -> DataFrame:
    return lex.compare_queries(spark, _lexicon(spark, base), _labelled_queries(), FEMININE_SOURCE)


def capped_hits(spark: SparkSession, base: str) -> DataFrame:
    matches = lex.search(_lexicon(spark, base), lex.field_is("lemma", "*in"), FEMININE_SOURCE)
    return lex.capped_hits(matches.select("entry_id", "lemma"), 1000)


def union_lemma_sets(spark: SparkSession, base: str) -> DataFrame:
    lexicon = _lexicon(spark, base)
    a = lex.search(lexicon, lex.last_syllable_in(), FEMININE_SOURCE)
    b = lex.search(lexicon, lex.feminine_person_query(), FEMININE_SOURCE)
    return lex.union_lemma_sets(a, b)


def _stems(spark: SparkSession, base: str) -> DataFrame:
    return derivation.strip_suffix(feminine_entries(spark, base).select("entry_id", "lemma"))


def strip_suffix(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the stems of the feminine lemmas as CSV and return them with their entries."""
    stems = _stems(spark, base)
    write_delimited(stems.select(F.col("stem").alias("stemmed_lemmas")), out_dir or scratch_path(spark, "stems_csv"))
    return stems


def umlaut_variants(spark: SparkSession, base: str) -> DataFrame:
    return derivation.umlaut_variants(_stems(spark, base))


def match_stem_variants(spark: SparkSession, base: str) -> DataFrame:
    return derivation.match_stem_variants(umlaut_variants(spark, base), _lexicon(spark, base))


def derive_masculine_lemmas(spark: SparkSession, base: str) -> DataFrame:
    return derivation.derive_masculine_lemmas(feminine_entries(spark, base).select("lemma"), _lexicon(spark, base))


def lemma_pair_table(spark: SparkSession, base: str) -> DataFrame:
    return derivation.lemma_pair_table(feminine_entries(spark, base).select("lemma"), _lexicon(spark, base))


def concat_lemma_lists(spark: SparkSession, base: str) -> DataFrame:
    masculine = derive_masculine_lemmas(spark, base)
    feminine = feminine_entries(spark, base).select("lemma").distinct()
    return lex.concat_lemma_lists(masculine, feminine, "masculine", "feminine")


def sentences_for_lemmas(spark: SparkSession, base: str) -> DataFrame:
    words = lex.search(_lexicon(spark, base), lex.last_syllable_in()).select("lemma")
    return concordance.sentences_for_lemmas(words, read_table(spark, base, "corpus_tokens"),
                                            read_table(spark, base, "corpus_sentences"))


def corpus_pattern_search(spark: SparkSession, base: str) -> DataFrame:
    words = feminine_entries(spark, base).select("lemma")
    return concordance.corpus_pattern_search(words, read_table(spark, base, "corpus_tokens"))


def lemma_origins(spark: SparkSession, base: str) -> DataFrame:
    """The feminine and derived masculine lemmas as one set, with their origin ('feminine' wins)."""
    fem = feminine_entries(spark, base).select("lemma").distinct()
    masc = derive_masculine_lemmas(spark, base)
    both = fem.select("lemma", F.lit(0).alias("o")).unionByName(masc.select("lemma", F.lit(1).alias("o")))
    return (both.groupBy("lemma").agg(F.min("o").alias("o"))
            .select("lemma", F.when(F.col("o") == 0, "feminine").otherwise("masculine").alias("origin")))


def _noun_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Example sentences for the feminine person nouns and their derived masculine forms."""
    origins = lemma_origins(spark, base)
    sents = concordance.sentences_for_lemmas(origins.select("lemma"), read_table(spark, base, "corpus_tokens"),
                                             read_table(spark, base, "corpus_sentences"))
    return sents.join(origins, "lemma").select("lemma", "origin", "sentence")


def highlight_matches(spark: SparkSession, base: str) -> DataFrame:
    return concordance.highlight_matches(_noun_sentences(spark, base).select("lemma", "sentence"), 2)


def dictionary_to_corpus(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write stems, lemma pairs, sentences and up to two highlighted sentences per lemma as CSV; return the sentences."""
    out = (out_dir or scratch_path(spark, "dictionary_csv")).rstrip("/")
    strip_suffix(spark, base, f"{out}/stems")
    write_delimited(lemma_pair_table(spark, base), f"{out}/lemma_pairs")
    sentences = _noun_sentences(spark, base).checkpoint()
    write_delimited(sentences, f"{out}/sentences")
    write_delimited(concordance.highlight_matches(sentences.select("lemma", "sentence"), 2), f"{out}/highlights")
    return sentences


WOMAN_ACTS = (Token(tag="ART"), Token(tag="ADJA", least=0, most=2), Token(word="*in", tag="NN"), Token(tag="VVFIN"))


def pattern_concordance(spark: SparkSession, base: str) -> DataFrame:
    """Lines for an article, up to two adjectives, a noun in '-in' and a finite verb."""
    return find_pattern(read_table(spark, base, "corpus_tokens"), WOMAN_ACTS)


def _person_nouns(spark: SparkSession, base: str) -> DataFrame:
    return lemma_origins(spark, base).withColumnRenamed("origin", "gender").checkpoint()


def person_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Mentions of women and men per year."""
    return persons.person_mentions(_person_nouns(spark, base), read_table(spark, base, "corpus_tokens"),
                                   read_table(spark, base, "text_meta"), derived.norms(spark, base))


def person_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Adjectives before feminine and masculine person nouns."""
    return persons.person_attributes(_person_nouns(spark, base), read_table(spark, base, "corpus_tokens"))


def annotate_person_nouns(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write every sentence that holds a person noun, with a label per word, as data to train a tagger on; return them."""
    sentences = persons.labelled_sentences(_person_nouns(spark, base), read_table(spark, base, "corpus_tokens"))
    return replace_table(sentences, out_dir or scratch_path(spark, "labelled_sentences"))


def recognise_person_nouns(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Learn person nouns from one dictionary, save the model, and classify the nouns that only others hold."""
    path = model_path or scratch_path(spark, "person_nouns")
    nouns = noun_model.noun_lemmas(_lexicon(spark, base), FEMININE_SOURCE)
    noun_model.fit_person_nouns(nouns, path)
    return noun_model.classify_nouns(nouns.where("NOT known"), path)


def new_word_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Corpus lemmas for the editors to consider as new entries."""
    return lex.new_word_candidates(_lexicon(spark, base), read_table(spark, base, "corpus_tokens"), read_table(spark, base, "text_meta"))
