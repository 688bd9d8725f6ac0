"""Sliced corpus tables: basic counts, frequencies, n-grams and co-occurrences per slice.

A document carries one label per slicing: 'all', 'corpus', 'audience',
'country', 'time' (year of publication, '1' when undated) and 'time_corpus'.
Every slicing is a function of (time label, corpus), so each table is first
aggregated at that finest grain, which has at most one row per key and cell,
and then rolled up to the six slicings. The token table is therefore never
multiplied by the number of slicings, and the catalogue join touches only the
small per-cell aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wortwerk.functions.stats import log_likelihood, poisson_significance
from wortwerk.operators.common import broadcast_if_small, sequential_ids, task_count, top_k_per_group
from wortwerk.operators.corpus import MOST_DATES, SENTENCE_KEY, TOKEN_KEY, latest_meta, tokens_once
from wortwerk.operators.word_pairs import word_pairs
from wortwerk.functions.text import clean_text, trim_space

SLICINGS = ("all", "corpus", "audience", "country", "time", "time_corpus")
UNDATED = "1"
TASK_TOKENS = 100_000       # tokens whose pairs or n-grams one task counts, so that they fit its memory
MOST_FORMS = 1_000_000      # word forms whose numbers are broadcast, some 50 bytes each; more are joined by a shuffle


def document_cells(tokens: DataFrame, meta: DataFrame) -> DataFrame:
    """(doc_id, time, corpus) for every document of the token table.

    The latest metadata row gives the corpus (trimmed, case kept, null when
    empty or missing) and the time label (year, or '1' when undated or
    without metadata).
    """
    return _in_cells(tokens.select("doc_id").distinct(), meta)


def _in_cells(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Rows with the time label and corpus of their document, which are broadcast unless there are very many."""
    latest = latest_meta(meta.select("doc_id", "corpus", "pub_date", "ingested_at"))
    corpus = trim_space(F.col("corpus"))
    cells = latest.select("doc_id", F.date_format("pub_date", "yyyy").alias("time"), F.when(corpus != "", corpus).alias("corpus"))
    return (rows.join(F.broadcast(cells) if meta.count() <= MOST_DATES else cells, "doc_id", "left")
            .withColumn("time", F.coalesce("time", F.lit(UNDATED))))


def _labels(catalogue: DataFrame, slicings: Sequence[str]) -> tuple[DataFrame, Column]:
    """Catalogue columns to join on corpus, and an array of (slicing, slice) labels."""
    cat = catalogue.select("corpus", "audience", "country")
    label = {
        "all": F.lit("all"),
        "corpus": F.col("corpus"),
        "audience": F.col("audience"),
        "country": F.col("country"),
        "time": F.col("time"),
        "time_corpus": F.when(F.col("corpus").isNotNull(), F.concat_ws("_", F.col("time"), F.col("corpus"))),
    }
    for s in slicings:
        if s not in label:
            raise ValueError(f"unknown slicing {s!r}; use some of {SLICINGS}")
    arr = F.filter(F.array(*[F.struct(F.lit(s).alias("slicing"), label[s].alias("slice")) for s in slicings]),
                   lambda x: x["slice"].isNotNull())
    return cat, arr


def roll_up(cells: DataFrame, catalogue: DataFrame, keys: Sequence[str], sums: Sequence[str],
            slicings: Sequence[str] = SLICINGS) -> DataFrame:
    """Re-aggregate a (time, corpus, keys..., sums...) table to (slicing, slice, keys..., sums...).

    The catalogue holds one row per corpus (a fixed, small table), so it is broadcast.
    """
    cat, arr = _labels(catalogue, slicings)
    labelled = (cells.join(F.broadcast(cat), "corpus", "left")
                .select(F.explode(arr).alias("_l"), *keys, *sums))
    return (labelled.groupBy(F.col("_l.slicing").alias("slicing"), F.col("_l.slice").alias("slice"), *keys)
            .agg(*[F.sum(c).cast("long").alias(c) for c in sums]))


def slice_corpus(tokens: DataFrame, meta: DataFrame, catalogue: DataFrame,
                 slicings: Sequence[str] = SLICINGS) -> DataFrame:
    """(doc_id, slicing, slice) for every document and slicing with a non-null label."""
    cat, arr = _labels(catalogue, slicings)
    cells = document_cells(tokens, meta)
    return (cells.join(F.broadcast(cat), "corpus", "left")
            .select("doc_id", F.explode(arr).alias("_l"))
            .select("doc_id", F.col("_l.slicing").alias("slicing"), F.col("_l.slice").alias("slice")))


def build_doc_sizes(tokens: DataFrame) -> DataFrame:
    """Token and sentence count of every document, each token position counted once."""
    return (tokens.dropDuplicates(TOKEN_KEY)
            .groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("tokens"), F.count_distinct("sent_id").alias("sentences")))


def _with_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    return df.join(cells, "doc_id", "inner")


def build_basic_stats(tokens: DataFrame, meta: DataFrame, catalogue: DataFrame,
                      slicings: Sequence[str] = SLICINGS) -> DataFrame:
    """Tokens, sentences and documents per slice as key-value rows (value as decimal text)."""
    sizes = build_doc_sizes(tokens)
    cells = document_cells(tokens, meta)
    per_cell = (_with_cells(sizes, cells)
                .groupBy("time", "corpus")
                .agg(F.sum("tokens").alias("tokens"), F.sum("sentences").alias("sentences"),
                     F.count(F.lit(1)).alias("documents")))
    rolled = roll_up(per_cell, catalogue, [], ["tokens", "sentences", "documents"], slicings)
    kv = rolled.select("slicing", "slice", F.explode(F.array(
        *[F.struct(F.lit(p).alias("param"), F.col(p).cast("string").alias("value"))
          for p in ("tokens", "sentences", "documents")])).alias("kv"))
    return kv.select("slicing", "slice", "kv.param", "kv.value")


def slice_token_totals(tokens: DataFrame, meta: DataFrame, catalogue: DataFrame,
                       slicings: Sequence[str] = SLICINGS) -> DataFrame:
    """(slicing, slice, total) token counts."""
    stats = build_basic_stats(tokens, meta, catalogue, slicings)
    return stats.where(F.col("param") == "tokens").select("slicing", "slice", F.col("value").cast("long").alias("total"))


def build_frequencies(tokens: DataFrame, meta: DataFrame, catalogue: DataFrame,
                      slicings: Sequence[str] = SLICINGS) -> DataFrame:
    """Absolute and per-million frequency of each (word, lemma, pos) per slice.

    word and lemma are NFC and trimmed, case kept; nulls form their own group.
    rel_freq = freq / slice tokens * 1e6.

    Tokens are counted as they are written and cleaned afterwards, once per distinct reading. The counts of a word are then
    brought together once, so the slices, of which a reading has up to one per slicing and cell, are added up in place.
    """
    per_cell = (_in_cells(tokens_once(tokens), meta)
                .groupBy("time", "corpus", "word", "lemma", "pos").agg(F.count(F.lit(1)).alias("freq")))
    clean = per_cell.select("time", "corpus", clean_text("word").alias("word"), clean_text("lemma").alias("lemma"), "pos", "freq")
    rolled = roll_up(clean.repartition("word"), catalogue, ["word", "lemma", "pos"], ["freq"], slicings)
    # One total per slice: bounded by the number of slices.
    totals = roll_up(per_cell.groupBy("time", "corpus").agg(F.sum("freq").alias("_total")), catalogue, [], ["_total"], slicings)
    return (rolled.join(F.broadcast(totals), ["slicing", "slice"])
            .select("slicing", "slice", "word", "lemma", "pos", "freq",
                    (F.col("freq") / F.col("_total") * 1e6).cast("double").alias("rel_freq")))


def _cell_sentences(tokens: DataFrame, meta: DataFrame) -> DataFrame:
    """Sentences with their places and forms (case kept), in reading order, and the document's (time, corpus) cell."""
    toks = (tokens_once(tokens).select(*SENTENCE_KEY, F.struct("tok_idx", clean_text("word").alias("form")).alias("tok"))
            .groupBy(*SENTENCE_KEY).agg(F.array_sort(F.collect_list("tok")).alias("toks")))
    return _in_cells(toks, meta)


def _ngram_windows(sentences: DataFrame, ns: Sequence[int]) -> DataFrame:
    """(time, corpus, start, lengths, text): the n-grams that begin at each token, as one text where possible.

    ``start`` holds the first words of every n-gram of the row and follows from the n-gram's text alone. A text of words
    that are null or hold a space can't be cut at spaces, so such n-grams get a row each.
    """
    at = F.col("i") + 1
    last = F.transform(F.array(*map(F.lit, ns)), lambda n: F.struct(n.alias("n"), F.get("idx", F.col("i") + n - 1).alias("idx")))
    lengths = F.transform(F.filter(last, lambda x: x["idx"] - F.col("first") == x["n"] - 1), lambda x: x["n"])
    odd = F.exists(F.slice("words", at, F.array_max("lengths")), lambda w: w.isNull() | w.contains(" "))
    text = F.array_join(F.slice("words", at, F.array_max("lengths")), " ")
    return (sentences.select("time", "corpus", F.col("toks.tok_idx").alias("idx"), F.col("toks.form").alias("words"))
            .select("*", F.posexplode("idx").alias("i", "first")).withColumn("lengths", lengths).where(F.size("lengths") > 0)
            .withColumn("lengths", F.explode(F.when(odd, F.transform("lengths", lambda n: F.array(n))).otherwise(F.array("lengths"))))
            .select("time", "corpus", F.substring_index(text, " ", min(ns)).alias("start"), "lengths", text.alias("text")))


def build_ngrams(tokens: DataFrame, meta: DataFrame, catalogue: DataFrame, ns: Iterable[int] = (3, 5, 7),
                 slicings: Sequence[str] = SLICINGS) -> DataFrame:
    """Word-form n-gram counts per slice (forms NFC and trimmed, case kept, punctuation included).

    N-grams with the same first words are brought together once, those of one place in the text as one row, and then
    counted for every length and slice without further shuffles.
    """
    tasks = task_count(tokens.sparkSession, tokens.count(), TASK_TOKENS)
    windows = _ngram_windows(_cell_sentences(tokens, meta), sorted(set(ns))).repartition(tasks, "start")
    # A row with a single length holds just that n-gram.
    ngram = F.when(F.size("lengths") == 1, F.col("text")).otherwise(F.call_function("substring_index", F.col("text"), F.lit(" "), F.col("n")))
    grams = (windows.select("*", F.explode("lengths").alias("n"))
             .groupBy("start", "time", "corpus", "n", ngram.alias("ngram")).agg(F.count(F.lit(1)).alias("freq")))
    return (roll_up(grams, catalogue, ["start", "n", "ngram"], ["freq"], slicings)
            .select("slicing", "slice", F.col("n").cast("int").alias("n"), "ngram", "freq"))


def build_cooccurrences(tokens: DataFrame, meta: DataFrame, catalogue: DataFrame, min_freq: int = 2,
                        min_sig: float = 1.0, slicings: Sequence[str] = SLICINGS) -> DataFrame:
    """Word pairs that share sentences more often than chance, per slice, with Poisson significance.

    Punctuation (tags starting with '$') is left out. For forms x < y: N =
    sentences of the slice, a and b = sentences with x and with y, k =
    sentences with both. Pairs need k >= min_freq, k > a*b/N, N > 1 and
    significance >= min_sig.

    Forms found in fewer than ``min_freq`` sentences of the whole corpus can
    never reach k >= min_freq in any slice (k <= min(a, b)), so they are dropped
    before pairing; this is exact. The others are numbered by frequency. Pairs
    themselves aren't shuffled: each form is sent once per sentence, with the
    more frequent forms beside it, and its pairs are counted and added up for
    the slices where it lands (``word_pairs``). Very frequent forms have few
    forms above them, so none gathers more than its share of the pairs.
    """
    # A sentence's set of forms is the same with or without the twice-delivered
    # copies, so no separate deduplication is needed here.
    forms = (tokens.where(~F.coalesce(F.col("pos").startswith("$"), F.lit(False)))
             .select(*SENTENCE_KEY, clean_text(F.col("word")).alias("form")))
    sentences = _in_cells(forms.groupBy(*SENTENCE_KEY).agg(F.collect_set("form").alias("forms")), meta)

    # Sentence totals per slice (N). Cells and slices are few, so their numbers come from windows over all of them.
    n_cell = sentences.groupBy("time", "corpus").agg(F.count(F.lit(1)).alias("N"))
    cat, labels = _labels(catalogue, slicings)
    labelled = (n_cell.join(F.broadcast(cat), "corpus", "left").select("time", "corpus", "N", F.explode(labels).alias("_l"))
                .withColumns({"cell": F.dense_rank().over(Window.orderBy("time", "corpus")) - 1,
                              "slice_id": F.dense_rank().over(Window.orderBy("_l")) - 1}).checkpoint())
    cells = labelled.groupBy("time", "corpus", "cell").agg(F.collect_list("slice_id").alias("slice_ids"))
    slices_of = [row["slice_ids"] for row in cells.orderBy("cell").collect()]  # one row per year and corpus
    names = labelled.groupBy("slice_id", "_l.slicing", "_l.slice").agg(F.sum("N").alias("N"))

    counted = sentences.select(F.explode("forms").alias("form")).groupBy("form").agg(F.count(F.lit(1)).alias("df"))
    vocabulary = sequential_ids(counted.where(F.col("df") >= min_freq), [F.col("df"), F.col("form")]).select("form", "id").checkpoint()
    known = broadcast_if_small(vocabulary, MOST_FORMS)
    in_cells = sentences.join(F.broadcast(cells.toDF("t", "c", "cell", "slice_ids")), F.expr("time <=> t AND corpus <=> c"))
    kept = (in_cells.select(*SENTENCE_KEY, "cell", "slice_ids", F.explode("forms").alias("form")).join(known, "form")
            .select(*SENTENCE_KEY, "cell", "slice_ids", "id"))
    single = (kept.groupBy("cell", "slice_ids", "id").agg(F.count(F.lit(1)).alias("b"))
              .select(F.explode("slice_ids").alias("slice_id"), F.col("id").alias("other"), "b")
              .groupBy("slice_id", "other").agg(F.sum("b").alias("b")).where(F.col("b") >= min_freq))
    # Each form with itself and the more frequent forms of its sentence: every pair once, at its rarer form.
    tasks = task_count(tokens.sparkSession, tokens.count(), TASK_TOKENS)
    by_form = (kept.groupBy(*SENTENCE_KEY, "cell").agg(F.array_sort(F.collect_list("id")).alias("ids"))
               .select("cell", "ids", F.posexplode("ids").alias("i", "form"))
               .select("cell", "form", F.slice("ids", F.col("i") + 1, F.size("ids")).alias("others"))
               .repartition(tasks, "form"))
    pairs = by_form.mapInArrow(word_pairs(slices_of, vocabulary.count(), min_freq), "slice_id int, form long, other long, k long, a long")
    # Totals have one row per slice: a bounded broadcast.
    found = _significant(pairs.join(single, ["slice_id", "other"]).join(F.broadcast(names), "slice_id"), min_sig)
    return (found.join(known.toDF("x", "form"), "form").join(known.toDF("y", "other"), "other")
            .select("slicing", "slice", F.least("x", "y").alias("word"), F.greatest("x", "y").alias("partner"), F.col("k").alias("freq"), "significance"))


def _significant(scored: DataFrame, min_sig: float) -> DataFrame:
    """Those of the counted pairs (k, a, b, N, ...) that share sentences significantly often."""
    lam = F.col("a").cast("double") * F.col("b") / F.col("N")
    sig = poisson_significance(F.col("k"), F.col("a"), F.col("b"), F.col("N"))
    return (scored.where((F.col("N") > 1) & (F.col("k") > lam))
            .withColumn("significance", sig)
            .where(F.col("significance") >= min_sig))


def query_collocates(tokens: DataFrame, meta: DataFrame, catalogue: DataFrame, query: str, min_freq: int = 2,
                     min_sig: float = 1.0, slicings: Sequence[str] = SLICINGS) -> DataFrame:
    """The rows of ``collocates_of`` over the co-occurrence table, for one query word and without that table.

    Only sentences that hold the query word are paired, and only with that word.
    """
    forms = (tokens.where(~F.coalesce(F.col("pos").startswith("$"), F.lit(False)))
             .select(*SENTENCE_KEY, clean_text(F.col("word")).alias("form")))
    cells = document_cells(tokens, meta)
    sentences = _with_cells(forms.groupBy(*SENTENCE_KEY).agg(F.collect_set("form").alias("forms")), cells)
    cell = ["time", "corpus"]
    totals = sentences.groupBy(*cell).agg(F.count(F.lit(1)).alias("N"))
    partners = (sentences.select(*cell, F.explode("forms").alias("form"), F.array_contains("forms", query).alias("with_query"))
                .groupBy(*cell, "form").agg(F.count(F.lit(1)).alias("df"), F.count_if("with_query").alias("k")))
    rolled = roll_up(partners, catalogue, ["form"], ["df", "k"], slicings)
    # One row per slice: a bounded broadcast.
    of_query = F.broadcast(rolled.where(F.col("form") == query).select("slicing", "slice", F.col("df").alias("a")))
    pairs = (rolled.where((F.col("k") >= min_freq) & (F.col("form") != query)).join(of_query, ["slicing", "slice"])
             .select("slicing", "slice", F.lit(query).alias("word"), F.col("form").alias("partner"), "k", "a", F.col("df").alias("b")))
    # Totals have one row per slice: a bounded broadcast.
    counted = pairs.join(F.broadcast(roll_up(totals, catalogue, [], ["N"], slicings)), ["slicing", "slice"])
    return _significant(counted, min_sig).select("slice", "word", "partner", F.col("k").alias("freq"), "significance")


def reduce_to_query_terms(table: DataFrame, terms: DataFrame, text_col: str = "ngram",
                          term_col: str = "term") -> DataFrame:
    """Rows whose space-separated ``text_col`` holds at least one of the terms exactly.

    The texts that hold a term are found once per distinct text by an equi-join on their words.
    """
    words = table.select(text_col).distinct().withColumn("_w", F.explode(F.split(text_col, " ")))
    hits = (words.join(terms.select(F.col(term_col).alias("_w")).distinct(), "_w", "left_semi")
            .select(text_col).distinct())
    return table.join(hits, text_col, "left_semi").select(*table.columns)


def basic_stats_select(basic: DataFrame, params: Sequence[str] = ("tokens", "sentences", "documents")) -> DataFrame:
    """Keep the named params and read values as integers ('12' and '12.0' both give 12)."""
    return (basic.where(F.col("param").isin(list(params)))
            .withColumn("value", F.col("value").cast("double").cast("long")))


def layer_filter(freqs: DataFrame, layer: str, value: str, drop: Sequence[str] = ("pos", "freq")) -> DataFrame:
    """Rows whose ``layer`` equals ``value`` exactly (case-sensitive), without the ``drop`` columns."""
    if layer not in ("word", "lemma", "pos"):
        raise ValueError("layer must be 'word', 'lemma' or 'pos'")
    return freqs.where(F.col(layer) == value).drop(*drop)


def frequency_timeline(freqs: DataFrame, layer: str, value: str) -> DataFrame:
    """Per period, the summed rel_freq of rows whose layer equals value; undated slice dropped."""
    rows = freqs.where(F.col("slice") != UNDATED).where(F.col(layer) == value)
    return (rows.groupBy(F.col("slice").alias("period"))
            .agg(F.sum("rel_freq").cast("double").alias("rel_freq"))
            .orderBy("period"))


def top_words_per_slice(freqs: DataFrame, pos: str = "NN", k: int = 5) -> DataFrame:
    """Top k (word, lemma) rows of one tag per slice by rel_freq (ties: word, lemma; nulls last)."""
    rows = freqs.where(F.col("pos") == pos)
    order = [F.col("rel_freq").desc(), F.col("word").asc_nulls_last(), F.col("lemma").asc_nulls_last()]
    return (top_k_per_group(rows, ["slice"], order, k)
            .select("slice", "word", "lemma", "rel_freq", F.col("rank").cast("int")))


def collocates_of(cooc: DataFrame, query: str) -> DataFrame:
    """Pairs holding ``query`` on either side, turned so that it is always in ``word``."""
    rows = cooc.where((F.col("word") == query) | (F.col("partner") == query))
    swap = F.col("partner") == query
    return rows.select("slice",
                       F.when(swap, F.col("partner")).otherwise(F.col("word")).alias("word"),
                       F.when(swap, F.col("word")).otherwise(F.col("partner")).alias("partner"),
                       "freq", "significance")


def top_collocates_per_slice(collocates: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("significance").desc(), F.col("partner").asc()]
    return top_k_per_group(collocates, ["slice"], order, k).withColumn("rank", F.col("rank").cast("int"))


def top_ngrams_per_slice(ngrams: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("freq").desc(), F.col("ngram").asc()]
    return (top_k_per_group(ngrams, ["slice"], order, k)
            .select("slice", "ngram", "freq", F.col("rank").cast("int")))


def collocate_cloud(collocates: DataFrame) -> DataFrame:
    """Per slice, its partner words sorted and joined by single spaces.

    One slice's partners are bounded by the vocabulary, and the output is one
    text per slice by definition.
    """
    return (collocates.groupBy("slice")
            .agg(F.array_join(F.array_sort(F.collect_list("partner")), " ").alias("text")))


def _words_in_slices(freqs: DataFrame) -> DataFrame:
    """(slicing, slice, word, freq), with the slices of a word in one place, so that comparing them needs no further shuffle."""
    return (freqs.select("slicing", "slice", "word", "freq").repartition("slicing", "word")
            .groupBy("slicing", "slice", "word").agg(F.sum("freq").alias("freq")))


def slice_keywords(freqs: DataFrame, least: float = 10.83) -> DataFrame:
    """Words significantly more frequent in a slice than in the other slices of its slicing, by log-likelihood.

    ``freqs`` is the frequency table; its rows are added up over lemma and tag. A slicing with one slice has no keywords.
    """
    words = _words_in_slices(freqs)
    # One row per slice: a bounded broadcast.
    sizes = freqs.groupBy("slicing", "slice").agg(F.sum("freq").alias("c"))
    sizes = sizes.withColumn("d", F.sum("c").over(Window.partitionBy("slicing")) - F.col("c"))
    rest = F.sum("freq").over(Window.partitionBy("slicing", "word")) - F.col("freq")
    a, b, c, d = (F.col(x) for x in ("freq", "rest_freq", "c", "d"))
    return (words.withColumn("rest_freq", rest).join(F.broadcast(sizes), ["slicing", "slice"])
            .where((d > 0) & (a / c > b / d)).withColumn("log_likelihood", log_likelihood(a, b, c, d))
            .where(F.col("log_likelihood") >= least)
            .select("slicing", "slice", "word", "freq", "rest_freq", "log_likelihood"))


def slice_distances(freqs: DataFrame) -> DataFrame:
    """Jensen-Shannon divergence between the vocabularies of any two slices of a slicing, and their shared words.

    A word found in one slice only adds half its share, so the sum over shared words is enough: the divergence is 1 less
    what they have in common. A word's pairs of slices are added up before the shuffle, to one row per pair and task.
    """
    words = _words_in_slices(freqs)
    # One row per slice: a bounded broadcast, and a bounded table of pairs.
    sizes = freqs.groupBy("slicing", "slice").agg(F.sum("freq").alias("size"))
    share = F.struct("slice", (F.col("freq") / F.col("size")).alias("share"))
    shares = (words.join(F.broadcast(sizes), ["slicing", "slice"]).groupBy("slicing", "word")
              .agg(F.array_sort(F.collect_list(share)).alias("in")).where(F.size("in") > 1))
    pairs = (shares.select("slicing", "in", F.posexplode("in").alias("at", "a"))
             .select("slicing", "a", F.explode(F.slice("in", F.col("at") + 2, F.size("in"))).alias("b")))
    p, q = F.col("a.share"), F.col("b.share")
    common = (p * F.log2((p + q) / p) + q * F.log2((p + q) / q)) / 2
    shared = (pairs.groupBy("slicing", F.col("a.slice").alias("slice_a"), F.col("b.slice").alias("slice_b"))
              .agg(F.count(F.lit(1)).alias("shared_words"), F.sum(common).alias("common")))
    a, b = (sizes.select("slicing", F.col("slice").alias(name)) for name in ("slice_a", "slice_b"))
    grid = a.join(b, "slicing").where("slice_a < slice_b")
    divergence = F.greatest(F.lit(0.0), 1 - F.coalesce("common", F.lit(0.0)))
    return (grid.join(shared, ["slicing", "slice_a", "slice_b"], "left")
            .select("slicing", "slice_a", "slice_b", F.coalesce("shared_words", F.lit(0)).cast("long").alias("shared_words"),
                    divergence.alias("divergence")))
