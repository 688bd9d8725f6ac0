"""N-gram search over the index: layer constraints per position, wildcards, per-million rates.

A search names n and a list of (position, layer, token) constraints that must
all hold; several may share a position and positions may stay free. Word
forms and lemmas are matched lower-cased, like the index; tags keep their case.
The year is not a filter: every year is searched (``years`` narrows it).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wortwerk.functions.stats import log_likelihood
from wortwerk.functions.text import token_matches


class Layer(IntEnum):
    WORD = 0
    LEMMA = 1
    POS = 2


LAYER_COLUMN = {Layer.WORD: "words", Layer.LEMMA: "lemmas", Layer.POS: "tags"}

SERIES_COLUMNS = ["ngram", "date", "freq", "ppm"]


@dataclass(frozen=True)
class SearchItem:
    """One constraint: the token at ``position`` (0-based) on ``layer`` must match ``token``."""

    position: int = 0
    layer: Layer = Layer.WORD
    token: str = ""

    def predicate(self) -> Column:
        layer = Layer(self.layer)
        token = self.token if layer == Layer.POS else self.token.lower()
        return token_matches(F.get(F.col(LAYER_COLUMN[layer]), self.position), token)


def _check_items(n: int, items: Sequence[SearchItem]) -> None:
    if n not in (1, 2, 3):
        raise ValueError(f"n must be 1, 2 or 3, not {n}")
    if not items:
        raise ValueError("a search needs at least one constraint")
    for it in items:
        if not 0 <= it.position < n:
            raise ValueError(f"position {it.position} is outside an n-gram of length {n}")
        if not it.token:
            raise ValueError("a search token must not be empty")


def matching_rows(index: DataFrame, n: int, items: Sequence[SearchItem],
                  years: Iterable[int] | None = None) -> DataFrame:
    """Index rows of length n on which every constraint holds (a null element never matches)."""
    _check_items(n, items)
    cond = F.col("n") == n
    for it in items:
        cond = cond & it.predicate()
    if years is not None:
        cond = cond & F.col("year").isin([int(y) for y in years])
    return index.where(cond)


def normalize_ppm(series: DataFrame, norms: DataFrame, n: int | Column) -> DataFrame:
    """Add (or replace) ``ppm`` = freq / total(n, date) * 1e6, and 0 when the norm is missing or not positive.

    Norms hold at most one row per n and calendar day, so broadcasting them is bounded.
    """
    n_col = n if isinstance(n, Column) else F.lit(n)
    base = series.drop("ppm") if "ppm" in series.columns else series
    if isinstance(n, Column):
        joined = (base.withColumn("_n", n_col)
                  .join(F.broadcast(norms.select(F.col("n").alias("_n"), "date", "total")), ["_n", "date"], "left")
                  .drop("_n"))
    else:
        joined = base.join(F.broadcast(norms.where(F.col("n") == n).select("date", "total")), "date", "left")
    ppm = F.when(F.col("total") > 0, F.col("freq") / F.col("total") * 1e6).otherwise(F.lit(0.0))
    return joined.withColumn("ppm", ppm.cast("double")).drop("total")


def search(index: DataFrame, norms: DataFrame, n: int, items: Sequence[SearchItem],
           years: Iterable[int] | None = None) -> DataFrame:
    """Daily series of the n-grams matching all constraints: (ngram, date, freq, ppm).

    Rows with the same word forms on one date add up, whatever their lemmas or tags.
    """
    hits = matching_rows(index, n, items, years)
    series = (hits.groupBy(F.array_join("words", " ").alias("ngram"), "date")
              .agg(F.sum("freq").cast("long").alias("freq")))
    return normalize_ppm(series, norms, n).select(*SERIES_COLUMNS)


def search_simple(index: DataFrame, norms: DataFrame, layer1: Layer, token1: str,
                  layer2: Layer | None = None, token2: str | None = None,
                  layer3: Layer | None = None, token3: str | None = None,
                  years: Iterable[int] | None = None) -> DataFrame:
    """One (layer, token) per position; the first missing token fixes n."""
    items = []
    for pos, (layer, token) in enumerate([(layer1, token1), (layer2, token2), (layer3, token3)]):
        if not token:
            break
        items.append(SearchItem(pos, Layer(layer), token))
    return search(index, norms, len(items), items, years)


def search_advanced(index: DataFrame, norms: DataFrame, n: int, items: Sequence[SearchItem],
                    years: Iterable[int] | None = None) -> DataFrame:
    """Any list of constraints for n-grams of length n."""
    return search(index, norms, n, items, years)


def search_by_year(series: DataFrame, years: DataFrame, focus_year: int) -> DataFrame:
    """A search result split by year, the focus year first, concatenated.

    Every row appears once whatever the focus year; the focus year only sets the
    order of the output.
    """
    tagged = series.withColumn("year", F.year("date")).join(F.broadcast(years.select("year")), "year", "inner")
    return (tagged.orderBy((F.col("year") != focus_year).cast("int"), F.col("year").desc(), "date", "ngram")
            .select("year", *SERIES_COLUMNS))


def word_surges(index: DataFrame, earlier_weeks: int = 4, least: float = 10.83) -> DataFrame:
    """Forms significantly more frequent in a week than in the weeks directly before it, by log-likelihood.

    Weeks start on Monday. A week without tokens counts among the earlier ones; a week with nothing before it has no surges.
    """
    week = F.trunc("date", "week")
    day = F.unix_date("week")
    weekly = (index.where(F.col("n") == 1).groupBy(week.alias("week"), F.col("words")[0].alias("word"))
              .agg(F.sum("freq").alias("freq")))

    def before(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy(day).rangeBetween(-7 * earlier_weeks, -1)

    totals = weekly.groupBy("week").agg(F.sum("freq").alias("c"))
    # One row per week: a small window and a bounded broadcast.
    totals = totals.withColumn("d", F.coalesce(F.sum("c").over(before()), F.lit(0)))
    a, b, c, d = (F.col(x) for x in ("freq", "earlier_freq", "c", "d"))
    return (weekly.withColumn("earlier_freq", F.coalesce(F.sum("freq").over(before("word")), F.lit(0)))
            .join(F.broadcast(totals), "week").where(d > 0).where(a / c > b / d)
            .withColumn("log_likelihood", log_likelihood(a, b, c, d)).where(F.col("log_likelihood") >= least)
            .select("week", "word", "freq", "earlier_freq", "log_likelihood"))


def explain_plan(found: DataFrame) -> DataFrame:
    """(line, text): the physical plan of a query, its tree of steps first and the details of each step after it.

    A step reads from the ones below it, so conditions that are applied early stand below the aggregation's exchange.
    """
    plan = found.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM {found}", found=found)
    return plan.select(F.posexplode(F.split("plan", "\n")).alias("line", "text"))
