"""Dictionary search over the lexicon table.

Queries are built from small Column helpers and combined with ``&`` and ``|``
by the caller, so any field query (exact values, ``*`` wildcards, a whole word
inside the definition, AND, OR and grouping) is one filter on one scan.
Lemmas are compared trimmed of white space; a null or empty lemma never matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wortwerk.functions.text import clean_text, regex_literal, token_matches, trim_space
from wortwerk.operators.corpus import TOKEN_KEY, document_dates

# Last syllables that mark feminine person nouns.
FEMININE_SYLLABLES = ("rin", "tin", "gin", "min", "sin", "chin", "fin", "phin")


def lemma() -> Column:
    """The entry's lemma trimmed of white space."""
    return trim_space(F.col("lemma"))


def has_lemma() -> Column:
    return F.coalesce(lemma() != "", F.lit(False))


def field_is(field: str, value: str) -> Column:
    """``field = value``: exact and case-sensitive; ``*`` stands for any run of characters."""
    col = lemma() if field == "lemma" else F.col(field)
    return token_matches(col, value)


def definition_has_word(word: str, field: str = "definition") -> Column:
    """The field holds ``word`` as a whole word, ignoring case; words are bounded by non-letters."""
    return F.col(field).rlike(r"(?iu)(?<!\p{L})" + regex_literal(word) + r"(?!\p{L})")


def last_syllable_in(syllables: Sequence[str] = FEMININE_SYLLABLES, anywhere: bool = False) -> Column:
    """The segmentation (split on '|') has at least two parts and its last part is one of ``syllables``.

    With ``anywhere``, any part after the first may match.
    """
    parts = F.split(F.col("segmentation"), r"\|")
    if anywhere:
        rest = F.slice(parts, 2, F.size(parts))
        hit = F.exists(rest, lambda p: p.isin(list(syllables)))
    else:
        hit = F.element_at(parts, -1).isin(list(syllables))
    return F.coalesce((F.size(parts) >= 2) & hit, F.lit(False))


def lemma_matches_regex(pattern: str) -> Column:
    """The whole trimmed lemma matches the Java regular expression ``pattern``."""
    return lemma().rlike(r"\A(?:" + pattern + r")\z")


def source_scope(sources: str | Sequence[str]) -> Column:
    """Membership in one or several dictionaries; an empty list or another type is an error."""
    if isinstance(sources, str):
        sources = [sources]
    elif isinstance(sources, (list, tuple)):
        if not sources:
            raise ValueError("the source list must not be empty")
        if not all(isinstance(s, str) for s in sources):
            raise TypeError("sources must be strings")
    else:
        raise TypeError("sources must be a string or a list of strings")
    return F.col("source").isin(list(sources))


def search(lexicon: DataFrame, query: Column, sources: str | Sequence[str] | None = None) -> DataFrame:
    """Entries matching ``query``, scoped to ``sources`` as ``(query) AND source IN (...)``.

    The output keeps every lexicon column, with the lemma trimmed.
    """
    cond = has_lemma() & F.coalesce(query, F.lit(False))
    if sources is not None:
        cond = cond & source_scope(sources)
    return lexicon.where(cond).withColumn("lemma", lemma())


def feminine_person_query() -> Column:
    """lemma = *in AND pos = NOUN AND (definition = Person OR Mensch OR Frau) AND gender = Fem."""
    person = definition_has_word("Person") | definition_has_word("Mensch") | definition_has_word("Frau")
    return field_is("lemma", "*in") & field_is("pos", "NOUN") & person & field_is("gender", "Fem")


def compare_queries(spark: SparkSession, lexicon: DataFrame, queries: Mapping[str, Column],
                    sources: str | Sequence[str] | None = None) -> DataFrame:
    """Per labelled query: number of matching entries and sorted distinct lemmas, in one scan.

    Every label gets a row, with 0 hits and an empty list when nothing matches.
    Lemmas are made distinct per label before they are gathered, so only one
    copy of each crosses to the final per-label row.
    """
    labels = list(queries)
    flags = F.filter(F.array(*[F.when(F.coalesce(q, F.lit(False)), F.lit(name)) for name, q in queries.items()]),
                     lambda x: x.isNotNull())
    hits = search(lexicon, F.lit(True), sources).select(F.explode(flags).alias("label"), "lemma")
    counts = hits.groupBy("label").agg(F.count(F.lit(1)).alias("hits"))
    lemmas = (hits.select("label", "lemma").distinct()
              .groupBy("label").agg(F.array_sort(F.collect_list("lemma")).alias("lemmas")))
    all_labels = spark.createDataFrame([(name,) for name in labels], "label string")
    return (all_labels.join(counts, "label", "left").join(lemmas, "label", "left")
            .select("label", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
                    F.coalesce("lemmas", F.array().cast("array<string>")).alias("lemmas")))


def capped_hits(matches: DataFrame, k: int = 1000, order_col: str = "entry_id") -> DataFrame:
    """At most k matches with the smallest ``order_col``, each carrying the uncapped total."""
    total = matches.agg(F.count(F.lit(1)).alias("total")).withColumn("_one", F.lit(1))
    top = matches.orderBy(order_col).limit(k).withColumn("_one", F.lit(1))
    # The total is a single row, so the join is a bounded broadcast.
    return top.join(F.broadcast(total), "_one").drop("_one")


def union_lemma_sets(a: DataFrame, b: DataFrame, col: str = "lemma") -> DataFrame:
    """Distinct union of two lemma lists."""
    return a.select(col).union(b.select(col)).distinct()


def concat_lemma_lists(first: DataFrame, second: DataFrame, first_origin: str, second_origin: str,
                       col: str = "lemma") -> DataFrame:
    """Append two lemma lists with their origin, keeping duplicates."""
    return (first.select(col, F.lit(first_origin).alias("origin"))
            .unionByName(second.select(col, F.lit(second_origin).alias("origin"))))


WORD_CLASSES = ("NN", "ADJ", "VV", "ADV")  # first letters of the tags of classes that dictionaries hold


def new_word_candidates(lexicon: DataFrame, tokens: DataFrame, meta: DataFrame) -> DataFrame:
    """(lemma, freq, documents, first_date, last_date) of corpus lemmas that no dictionary lists.

    Lemmas are compared in NFC and trimmed, case kept. Undated documents count, but give no date.
    """
    listed = lexicon.select(clean_text("lemma").alias("lemma")).distinct()
    tag = reduce(Column.__or__, (F.col("pos").startswith(c) for c in WORD_CLASSES))
    found = tokens.where(tag).select(*TOKEN_KEY, clean_text("lemma").alias("lemma")).where("lemma <> ''").join(listed, "lemma", "left_anti")
    per_document = found.dropDuplicates(TOKEN_KEY).groupBy("lemma", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_document.join(document_dates(meta), "doc_id", "left").groupBy("lemma")
            .agg(F.sum("n").alias("freq"), F.count(F.lit(1)).alias("documents"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))
