"""Mix the documents of several sources to target sizes, without sorting them.

Every document has a hash. A source takes each of its documents as often as its whole budget allows, and once
more those whose hash lies below a threshold. The threshold comes from histograms: sizes are summed per source
and leading hash bits, the bucket in which the budget runs out is found, and only that bucket is summed again
by the next bits. The last document is taken if that comes closer to the target. The work is two scans, however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wortwerk.llm.tables import same, small, stored

WORDS = r"[^\x20\x09-\x0D]+"
BITS = 10   # hash bits that one histogram resolves
LEVELS = 4  # histograms; 40 bits tell a trillion documents apart
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of anything but blanks and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3 and again from 1 for the sources by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % 3 + 1).cast("double"))


def source_targets(sources: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): shares of the total size by weight, at most ``most`` times.

    Filling sources in order of the level at which they reach their limit gives the same targets as sharing each
    excess again until none is above. The windows run over one row per source. Sources of size 0 get 0.
    """
    level = F.col("source_size") * most / F.col("weight")
    order = Window.orderBy(level, F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0)))
    reached = left / F.sum("weight").over(rest)
    final = F.max(F.when(level >= reached, reached)).over(everything)  # as if only smaller sources were full
    return (sources.withColumn("reached", reached).withColumn("level", level)
            .withColumn("final", F.coalesce(final, F.lit(0.0)))
            .withColumn("target", F.least(F.col("source_size").cast("double") * most, F.col("final") * F.col("weight")))
            .select("source", "source_size", "weight", "target"))


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned("mix_hash", 64 - BITS * (level + 1)).bitwiseAND((1 << BITS) - 1)


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole repeats, and the hash prefix below which documents are taken once more."""
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = stored(targets.withColumn("repeats", repeats.cast("long"))
                   .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
                   .withColumn("prefix", F.lit(0).cast("long")), "mix-level")
    for level in range(LEVELS):
        prefix = F.shiftrightunsigned("mix_hash", 64 - BITS * level) if level else F.lit(0).cast("long")
        inside = sized.withColumn("prefix", prefix).withColumn("bucket", _bucket(level))
        bounds = small(state.select("source", "prefix"))
        sums = (inside.join(bounds, same(inside, bounds, "source", "prefix"), "left_semi")
                .groupBy("source", "bucket").agg(F.sum("size").alias("size")))
        running = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        sums = sums.withColumn("upto", running).withColumnRenamed("source", "of")
        fits = F.col("upto") <= F.col("budget")
        found = (state.join(sums, state["source"].eqNullSafe(sums["of"]), "left").groupBy(*state.columns)
                 .agg(F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("under"),
                      F.min(F.when(~fits, F.col("upto"))).alias("over"),
                      F.coalesce(F.min(F.when(~fits, F.col("bucket"))),
                                 F.max(F.when(fits, F.lit(1 << BITS))), F.lit(0)).alias("edge")))
        closer = F.coalesce(F.col("over") - F.col("budget") < F.col("budget") - F.col("under"), F.lit(False))
        last = F.when(closer, 1).otherwise(0) if level == LEVELS - 1 else F.lit(0)
        state = stored(found.withColumn("prefix", F.col("prefix") * (1 << BITS) + F.col("edge") + last)
                       .withColumn("budget", F.col("budget") - F.col("under")).select(*state.columns), "mix-level")
    return state


def mix_sources(docs: DataFrame, weights=cyclic_weights, most: int = MOST_REPEATS) -> DataFrame:
    """All rows of ``docs`` with mix_size, mix_source_size, mix_target and mix_repeats.

    ``weights`` maps one row per source (source, source_size) to the same rows with a positive weight. A source
    misses its target by half a document at most. Null is a source of its own and a null text has size 0. Rows equal in
    doc_id and text are taken alike, so together they count as one document there, and empty tables stay empty. Reruns choose the same documents.
    """
    keyed = (docs.withColumn("mix_size", word_count(F.col("text")))
             .withColumn("mix_hash", F.xxhash64("doc_id", "text")))
    sized = stored(keyed.select("source", F.col("mix_size").alias("size"), "mix_hash"), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    state = _thresholds(sized, source_targets(weights(sources), most))
    state = state.select(F.col("source").alias("mix_source"), F.col("source_size").alias("mix_source_size"),
                         F.col("target").alias("mix_target"), F.col("repeats").alias("mix_whole"), F.col("prefix").alias("mix_prefix"))
    below = F.shiftrightunsigned("mix_hash", 64 - BITS * LEVELS) < F.col("mix_prefix")
    return (keyed.join(small(state), keyed["source"].eqNullSafe(state["mix_source"]))
            .withColumn("mix_repeats", F.col("mix_whole") + F.when(below & (F.col("mix_whole") < most), 1).otherwise(0))
            .drop("mix_source", "mix_hash", "mix_whole", "mix_prefix"))


def repeated(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: every row as often as the mix takes it."""
    return (mixed.where("mix_repeats > 0")
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix_repeats")))).select(*columns))
