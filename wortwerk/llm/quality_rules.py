"""Quality rules that vote, and a filter that weighs their votes by how reliable each rule turns out to be.

Each rule calls a document good or bad, or abstains. Expectation-maximisation over the counts of all vote
patterns estimates how often each rule votes which way on good and on bad documents; a document is kept by its
posterior probability of being good, not by passing every rule. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wortwerk.llm.tables import stored

BLANKS = " \t\n\x0b\f\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
PLACE_BITS = 24      # of a window's sort key, for its place in the text; the rest is its hash. Longer texts sort both apart
LEAST_WORDS = 50
MOST_REPEATED = 50   # percent of the words in repeated windows
KEEP_FROM = 0.5
ROUNDS = 8           # where only one rule speaks, more rounds would slowly forget its first guess
PRIOR_GOOD = 0.9
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouts", "n_stops"]
#: How often a rule votes good and bad, on good and on bad documents, before the first round. A bad vote starts as
#: nearly certain; a rule that others contradict loses weight in later rounds.
FIRST_GUESS = {"good": (0.6, 0.0001), "bad": (0.4, 0.3)}
GUESS_ROWS = 0.5     # documents that the first guess weighs as much as, in every round


def _zip(*arrays: Column) -> Column:
    return F.arrays_zip(*(a.alias(f"c{k}") for k, a in enumerate(arrays)))


def _from(array: Column, start: int) -> Column:
    return F.slice(array, F.lit(start), F.size(array))


def _repeated_windows(words: Column, hashes: Column, places: Column) -> Column:
    """Places of the windows that equal another one, from the hashes and places of all windows in order of the hashes."""
    neighbours = F.filter(_zip(hashes, _from(hashes, 2), places, _from(places, 2)), lambda k: k["c0"] == k["c1"])
    equal = F.filter(neighbours, lambda k: F.slice(words, k["c2"] + 1, F.lit(3)) == F.slice(words, k["c3"] + 1, F.lit(3)))
    return F.array_sort(F.array_distinct(F.flatten(F.transform(equal, lambda k: F.array(k["c2"], k["c3"])))))


def text_measures(docs: DataFrame, place_bits: int = PLACE_BITS) -> DataFrame:
    """Add the counts that the rules use; null texts count as empty.

    n_words; word_chars, the characters in words; n_symbols; n_dup_lines, lines with a word that equal an earlier
    line; n_repeat_words, the words in windows of three words that occur at least twice; n_lines, lines with a word;
    n_shouts, runs of three or more capitals; n_stops, full stops.

    A window's sort key holds its hash and its place, so sorting numbers brings equal windows side by side; the words
    of neighbours are then compared. Texts of more words than ``place_bits`` can number sort pairs of both instead,
    which is slower and gives the same counts.
    """
    text, words, keys = F.col("qr_text"), F.col("qr_words"), F.col("qr_keys")
    place = F.lit((1 << place_bits) - 1)
    is_long, pairs_of = F.size("qr_words") > (1 << place_bits), F.col("qr_pairs")
    windows = F.slice(_zip(words, _from(words, 2), _from(words, 3)), F.lit(1),
                      F.greatest(F.size(words) - 2, F.lit(0)))
    key = F.transform(windows, lambda w, i: F.xxhash64(w).bitwiseAND(F.lit(-1 << place_bits)).bitwiseOR(i))
    hashed = F.transform(windows, lambda w, i: F.struct(F.xxhash64(w).alias("hash"), i.alias("place")))
    close = F.filter(_zip(keys, _from(keys, 2)), lambda k: k["c0"].bitwiseXOR(k["c1"]) <= place)
    close = F.filter(close, lambda k: k["c0"].bitwiseXOR(k["c1"]) >= 0)
    pairs = F.transform(close, lambda k: F.struct(*(k[c].bitwiseAND(place).cast("int").alias(c) for c in ("c0", "c1"))))
    equal = F.filter(pairs, lambda k: F.slice(words, k["c0"] + 1, F.lit(3)) == F.slice(words, k["c1"] + 1, F.lit(3)))
    twice = F.array_sort(F.array_distinct(F.flatten(F.transform(equal, lambda k: F.array(k["c0"], k["c1"])))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
    covered = F.aggregate("qr_twice", start, lambda a, i: F.struct(
        (a["n"] + F.least(i - a["last"], F.lit(3))).alias("n"), i.alias("last")), lambda a: a["n"])
    return (docs.withColumn("qr_text", F.btrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)))
            .withColumn("qr_words", F.when(text != "", F.split(text, BETWEEN_WORDS)).otherwise(F.array().cast("array<string>")))
            .withColumn("qr_keys", F.when(~is_long, F.sort_array(key)))
            .withColumn("qr_pairs", F.when(is_long, F.sort_array(hashed)))
            .withColumn("qr_twice", F.when(is_long, _repeated_windows(words, pairs_of["hash"], pairs_of["place"])).otherwise(twice))
            .withColumn("qr_lines", F.filter(F.split(F.coalesce("text", F.lit("")), "\n"),
                                             lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
            .select(*docs.columns,
                    F.size("qr_words").cast("long").alias("n_words"),
                    F.length(F.array_join("qr_words", "")).cast("long").alias("word_chars"),
                    (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                    (F.size("qr_lines") - F.size(F.array_distinct("qr_lines"))).cast("long").alias("n_dup_lines"),
                    covered.alias("n_repeat_words"),
                    F.size("qr_lines").alias("n_lines"),
                    F.regexp_count(text, F.lit(r"\p{Lu}{3,}")).alias("n_shouts"),
                    (F.length(text) - F.length(F.replace(text, F.lit("."), F.lit("")))).alias("n_stops")))


def rule_votes() -> dict[str, Column]:
    """Votes on the counts of ``text_measures``: 1 for good, 0 for bad, null to abstain."""
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    length = F.col("word_chars") / words
    return {
        "long_enough": F.when(F.col("n_words") < LEAST_WORDS, 0).when(F.col("n_words") >= 2 * LEAST_WORDS, 1),
        "word_length": F.when((length < 2.5) | (length > 12), 0).when(length.between(3, 9), 1),
        "has_sentences": F.when(F.col("n_stops") * 100 < words, 0).when(F.col("n_stops") * 40 >= words, 1),
        "few_symbols": F.when(F.col("n_symbols") / words > 0.1, 0),
        "not_repetitive": F.when(F.col("n_repeat_words") / words > 0.4, 0),
        "lines_differ": F.when(F.col("n_dup_lines") / lines > 0.2, 0),
        "no_shouting": F.when(F.col("n_shouts") / words > 0.2, 0),
    }


def fit_votes(voted: DataFrame, rules: list[str]) -> Column:
    """Posterior probability of a good document, as an expression over the vote columns.

    The votes are first counted by pattern: at most 3 to the power of the number of rules, however many
    documents there are. Each round is one aggregation over these patterns, of which one row of sums returns.
    """
    patterns = stored(voted.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns")
    prior, rates = PRIOR_GOOD, {rule: FIRST_GUESS for rule in rules}

    def posterior() -> Column:
        odds = F.lit(math.log(prior / (1 - prior)))
        for rule, rate in rates.items():
            (good_1, good_0), (bad_1, bad_0) = rate["good"], rate["bad"]
            odds = odds + (F.when(F.col(rule) == 1, math.log(good_1 / bad_1)).when(F.col(rule) == 0, math.log(good_0 / bad_0))
                           .otherwise(math.log((1 - good_1 - good_0) / (1 - bad_1 - bad_0))))
        return 1 / (1 + F.exp(-odds))

    for _ in range(ROUNDS):
        share = {"good": F.col("n") * F.col("p"), "bad": F.col("n") * (1 - F.col("p"))}
        sums = [F.sum(share[kind]).alias(kind) for kind in share]
        sums += [F.sum(F.when(F.col(rule) == vote, share[kind]).otherwise(0.0)).alias(f"{rule}_{kind}_{vote}")
                 for rule in rules for kind in share for vote in (1, 0)]
        row = patterns.withColumn("p", posterior()).agg(*sums).first()
        if row["good"] is None:
            break
        prior = (row["good"] + GUESS_ROWS * PRIOR_GOOD) / (row["good"] + row["bad"] + GUESS_ROWS)
        rates = {rule: {kind: tuple((row[f"{rule}_{kind}_{vote}"] + GUESS_ROWS * first) / (row[kind] + GUESS_ROWS)
                                    for vote, first in zip((1, 0), FIRST_GUESS[kind], strict=True))
                        for kind in share} for rule in rules}
    return posterior()


def judge_quality(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with the counts of ``text_measures``, ``base_failed``, ``good`` and ``kept``.

    ``base_failed`` marks texts under 50 words and those where over half of the words stand in repeated windows; it
    always rejects. ``good`` is the posterior probability. Null and empty texts fail, and equal texts get equal
    verdicts. Columns of ``docs`` that have the name of a new one are replaced.
    """
    return judge(text_measures(docs.drop(*MEASURES)))


def judge(measured: DataFrame) -> DataFrame:
    """The verdicts of ``judge_quality`` for measured rows, which are stored once for all rounds.

    The rules' reliability is estimated on documents that are still in question.
    """
    votes = rule_votes()
    rules = [f"vote_{rule}" for rule in votes]
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    voted = stored(measured.withColumns({f"vote_{rule}": vote.cast("int") for rule, vote in votes.items()})
                   .withColumn("base_failed", failed), "quality-votes")
    return (voted.withColumn("good", fit_votes(voted.where(~F.col("base_failed")), rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good") >= KEEP_FROM)))
