"""Free token patterns over sentences: any sequence of word, lemma and tag conditions with repetitions.

Each token of a sentence is written as one digit per condition that tells whether it holds, and the pattern becomes a
regular expression over these digits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wortwerk.functions.text import clean_text, token_matches
from wortwerk.operators.corpus import SENTENCE_KEY, sentence_arrays


@dataclass(frozen=True)
class Token:
    """From ``least`` to ``most`` tokens in a row that meet all given conditions; ``most=None`` is without end.

    ``*`` in a condition stands for any run of characters. Comparison is case-sensitive and null meets no condition. A
    token without conditions is any token.
    """

    word: str | None = None
    lemma: str | None = None
    tag: str | None = None
    least: int = 1
    most: int | None = 1

    def __post_init__(self):
        if self.least < 0 or (self.most is not None and self.most < max(self.least, 1)):
            raise ValueError(f"a token can't repeat from {self.least} to {self.most} times")

    def holds(self, word: Column, lemma: Column, tag: Column) -> Column:
        met = F.lit(True)
        for value, wanted in ((word, self.word), (lemma, self.lemma), (tag, self.tag)):
            if wanted is not None:
                met = met & F.coalesce(token_matches(value, wanted), F.lit(False))
        return met


def pattern_regex(pattern: Sequence[Token]) -> str:
    """The pattern over tokens written as a mark, 1 if the token directly follows the one before, and a digit per condition."""
    parts = []
    for at, token in enumerate(pattern):
        most = "" if token.most is None else token.most
        parts.append(f"(?:1[01]{{{at}}}1[01]{{{len(pattern) - at - 1}}}){{{token.least},{most}}}")
    return "^" + "".join(parts)


def _candidates(tokens: DataFrame, pattern: Sequence[Token]) -> DataFrame:
    """Sentences with a token for every condition that must be met; one narrow row each crosses the shuffle."""
    needed = [token for token in pattern if token.least > 0]
    clean = tokens.select(*SENTENCE_KEY, clean_text("word").alias("word"), clean_text("lemma").alias("lemma"), "pos")
    flags = clean.select(*SENTENCE_KEY, *(t.holds(F.col("word"), F.col("lemma"), F.col("pos")).alias(f"has_{i}") for i, t in enumerate(needed)))
    names = [f"has_{i}" for i in range(len(needed))]
    any_needed = flags.where(" OR ".join(names))
    return any_needed.groupBy(*SENTENCE_KEY).agg(*(F.max(c).alias(c) for c in names)).where(" AND ".join(names)).select(*SENTENCE_KEY)


def find_pattern(tokens: DataFrame, pattern: Sequence[Token]) -> DataFrame:
    """Keyword-in-context lines: (doc_id, sent_id, start_idx, n_tokens, left_context, hit, right_context).

    A hit is a run of tokens of one sentence with consecutive ``tok_idx`` that fills the pattern from its first to its
    last condition. Each token starts at most one hit, in which every condition repeats as often as the rest allows.
    Words are in NFC and trimmed, and joined by single spaces.
    """
    if not any(token.least > 0 for token in pattern):
        raise ValueError("a pattern needs at least one token")
    width = len(pattern) + 1
    sentences = sentence_arrays(tokens.join(_candidates(tokens, pattern), SENTENCE_KEY, "left_semi"), lower=False)
    follows = F.transform("toks", lambda t, i: (i > 0) & (t["tok_idx"] == F.get(F.col("toks"), i - 1)["tok_idx"] + 1))
    digits = F.transform("toks", lambda t, i: F.concat(
        F.when(F.get(F.col("follows"), i), "1").otherwise("0"),
        *(F.when(token.holds(t["form"], t["lemma"], t["tag"]), "1").otherwise("0") for token in pattern)))
    coded = sentences.withColumn("follows", follows).withColumn("digits", F.array_join(digits, ""))

    def length(at: Column) -> Column:
        """Tokens of the hit that starts at a place; its first token needn't follow another one."""
        rest = F.concat(F.lit("1"), F.substring(F.col("digits"), at * width + 2, F.length("digits")))
        return (F.length(F.regexp_extract(rest, pattern_regex(pattern), 0)) / width).cast("int")

    def words(start: Column, n: Column) -> Column:
        return F.array_join(F.slice("words", start, n), " ")

    hits = (coded.select(*SENTENCE_KEY, F.transform("toks", lambda t: t["form"]).alias("words"),
                         F.transform("toks", lambda t: t["tok_idx"]).alias("places"),
                         F.posexplode(F.transform("toks", lambda t, i: length(i))).alias("at", "n_tokens"))
            .where("n_tokens > 0"))
    return hits.select(*SENTENCE_KEY, F.get("places", F.col("at")).alias("start_idx"), "n_tokens",
                       words(F.lit(1), F.col("at")).alias("left_context"), words(F.col("at") + 1, F.col("n_tokens")).alias("hit"),
                       words(F.col("at") + F.col("n_tokens") + 1, F.size("words")).alias("right_context"))
