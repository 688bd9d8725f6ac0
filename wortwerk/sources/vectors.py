"""Reading word2vec text files held as (model, line_no, line) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Surrounding spaces, tabs and carriage returns of a line.
_EDGE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def load_word_vectors(lines: DataFrame, dim: int | None = None) -> DataFrame:
    """One vector per model and word from word2vec text lines.

    Line 0 is the header and is skipped. Each other line is trimmed and split on
    single spaces: the word, then the numbers as doubles. The number count of
    line 1 fixes a model's dimension (or ``dim`` when given); other lines are
    dropped, as are lines with a field that is not a number. A word on several
    lines keeps the one with the largest line_no.
    """
    body = lines.where(F.col("line_no") > 0).select(
        "model", "line_no", F.split(F.regexp_replace("line", _EDGE, ""), " ").alias("parts"))
    parsed = body.select("model", "line_no", F.col("parts")[0].alias("word"),
                         F.transform(F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(1))),
                                     lambda x: x.try_cast("double")).alias("vector"),
                         (F.size("parts") - 1).alias("k"))
    if dim is None:
        # One row per model: a bounded broadcast.
        dims = (parsed.where(F.col("line_no") == 1).groupBy("model").agg(F.max("k").alias("dim")))
        parsed = parsed.join(F.broadcast(dims), "model")
    else:
        parsed = parsed.withColumn("dim", F.lit(dim))
    valid = parsed.where((F.col("k") == F.col("dim")) & (F.col("k") > 0)
                         & F.forall("vector", lambda x: x.isNotNull()) & (F.col("word") != ""))
    latest = valid.groupBy("model", "word").agg(F.max_by("vector", "line_no").alias("vector"))
    return latest.select("model", "word", "vector")

