"""Operators on n-gram time series (ngram, date, freq, ppm).

Series are long tables: one row per n-gram and day. Every operator keeps the
full schema, so an empty result still has its columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wortwerk.functions.dates import bucket_function
from wortwerk.operators.common import sequential_ids
from wortwerk.operators.search import SERIES_COLUMNS, normalize_ppm


def granulate(series: DataFrame, granularity: str | Callable[[Column], Column] = "month",
              date_col: str = "date") -> DataFrame:
    """Roll a daily series up to buckets: freq and the daily ppm values are summed.

    The bucket's ppm is the sum of daily rates, not a pooled rate. Rows with a
    null date are dropped. ``granularity`` is a bucket name or any
    ``Column -> Column`` function (a ``pandas_udf`` returning dates fits too).
    """
    fn = bucket_function(granularity)
    return (series.where(F.col(date_col).isNotNull())
            .groupBy("ngram", fn(F.col(date_col)).alias("bucket"))
            .agg(F.sum("freq").alias("freq"), F.sum("ppm").cast("double").alias("ppm"))
            .select("ngram", "bucket", "freq", "ppm"))


def merge_series(series: DataFrame, norms: DataFrame, n: int, label: str = "All",
                 norm_n: int | None = None) -> DataFrame:
    """Sum all n-grams per date under one label and recompute ppm from the summed counts.

    The rate divides by the norm of ``n``; ``norm_n=1`` reproduces dividing by
    the unigram norm whatever n is. Apply to daily rows, before roll-up or smoothing.
    """
    merged = (series.groupBy("date").agg(F.sum("freq").cast("long").alias("freq"))
              .select(F.lit(label).alias("ngram"), "date", "freq"))
    return normalize_ppm(merged, norms, n if norm_n is None else norm_n).select(*SERIES_COLUMNS)


def moving_average(series: DataFrame, k: int, order_col: str = "date",
                   value_cols: tuple[str, ...] = ("freq", "ppm")) -> DataFrame:
    """Trailing mean over the last k rows of each n-gram, short frames included.

    The frame counts rows, so gaps in time are skipped rather than read as zero.
    For k < 2 the input is returned unchanged. One n-gram's rows are bounded by
    the number of buckets, so the per-n-gram window stays small.
    """
    if k < 2:
        return series
    w = Window.partitionBy("ngram").orderBy(order_col).rowsBetween(-(k - 1), 0)
    out = series
    for c in value_cols:
        out = out.withColumn(c, F.avg(F.col(c).cast("double")).over(w))
    return out


def top_series(series: DataFrame, k: int = 5, value_col: str = "freq") -> DataFrame:
    """All rows of the k n-grams with the largest summed ``value_col`` (ties: smaller ngram first)."""
    totals = series.groupBy("ngram").agg(F.sum(value_col).alias("_total"))
    top = totals.orderBy(F.col("_total").desc(), F.col("ngram").asc()).limit(k).select("ngram")
    # At most k rows: a bounded broadcast.
    return series.join(F.broadcast(top), "ngram", "left_semi")


def series_head(series: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows in date order (ties by ngram), numbered from 1."""
    head = series.orderBy("date", "ngram").limit(k)
    w = Window.orderBy("date", "ngram")
    return head.select(F.row_number().over(w).alias("row_number"), *series.columns)


def _flow_parts(series: DataFrame, n: int) -> DataFrame:
    if n not in (2, 3):
        raise ValueError("a flow diagram needs n-grams of length 2 or 3")
    return (series.withColumn("_parts", F.split("ngram", " "))
            .where(F.size("_parts") == n))


def flow_edges(series: DataFrame, n: int) -> DataFrame:
    """Links between adjacent tokens of the n-grams, weighted by summed ppm.

    A node is a token text without its position, so a link may loop.
    """
    parts = _flow_parts(series, n)
    links = parts.select(F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(n - 2)),
        lambda i: F.struct(F.col("_parts")[i].alias("source"), F.col("_parts")[i + 1].alias("target")))).alias("e"),
        "ppm")
    return (links.groupBy(F.col("e.source").alias("source"), F.col("e.target").alias("target"))
            .agg(F.sum("ppm").cast("double").alias("weight")))


def flow_nodes(series: DataFrame, n: int) -> DataFrame:
    """Distinct token texts numbered from 0 in order of first sight.

    Rows are walked by date, then ngram, and each row's parts left to right.
    """
    parts = _flow_parts(series, n)
    seen = parts.select("date", "ngram", F.posexplode("_parts").alias("p", "label"))
    first = seen.groupBy("label").agg(F.min(F.struct("date", "ngram", "p")).alias("_first"))
    numbered = sequential_ids(first, [F.col("_first")], "node_id")
    return numbered.select("node_id", "label")


def calendar_grid(series: DataFrame) -> DataFrame:
    """Daily ppm laid out over the whole calendar years of the series' dates.

    weekday: 0 Monday .. 6 Sunday; week: column in a grid of Monday-started
    weeks, 0 for the week holding 1 January. Days without data get 0.
    """
    daily = (series.where(F.col("date").isNotNull())
             .groupBy("date").agg(F.sum("ppm").alias("ppm_sum")))
    years = daily.select(F.year("date").alias("year")).distinct()
    days = years.select("year", F.explode(F.sequence(F.make_date("year", F.lit(1), F.lit(1)),
                                                     F.make_date("year", F.lit(12), F.lit(31)))).alias("date"))
    jan1 = F.make_date("year", F.lit(1), F.lit(1))
    grid = days.join(daily, "date", "left")
    return grid.select(
        "year", "date",
        F.floor((F.datediff("date", jan1) + F.weekday(jan1)) / 7).cast("int").alias("week"),
        F.weekday("date").cast("int").alias("weekday"),
        F.coalesce(F.col("ppm_sum"), F.lit(0.0)).cast("double").alias("ppm"))


def distinct_values(df: DataFrame, col: str = "ngram") -> DataFrame:
    """Distinct values of one column."""
    return df.select(col).distinct()


def lookup_forms(forms: DataFrame, form_lookup: DataFrame, year: int, col: str = "word") -> DataFrame:
    """Lemma and tag of each distinct form for one year; both null when the form is unknown."""
    lk = form_lookup.where(F.col("year") == year).select(F.col("word").alias(col), "lemma", "pos")
    return forms.select(col).distinct().join(lk, col, "left").select(col, "lemma", "pos")


def annotate_ngrams(series: DataFrame, form_lookup: DataFrame, year: int, layer: str = "lemma") -> DataFrame:
    """Add a column named after ``layer`` with each token of the ngram replaced by its lemma or tag.

    Unknown tokens, and tokens whose reading is null, stay as they are. The
    lookup runs once per distinct n-gram, then joins back.
    """
    if layer not in ("lemma", "pos"):
        raise ValueError("layer must be 'lemma' or 'pos'")
    lk = form_lookup.where(F.col("year") == year).select(F.col("word").alias("_tok"), F.col(layer).alias("_val"))
    grams = series.select("ngram").distinct()
    toks = grams.select("ngram", F.posexplode(F.split("ngram", " ")).alias("_p", "_tok"))
    mapped = (toks.join(lk, "_tok", "left")
              .select("ngram", "_p", F.coalesce("_val", "_tok").alias("_out")))
    rebuilt = mapped.groupBy("ngram").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_p", "_out"))), lambda x: x["_out"]),
                     " ").alias(layer))
    return series.join(rebuilt, "ngram", "left")
