"""Streaming daily word counts kept current as document metadata arrives.

The metadata table is read as a stream. Each micro-batch takes all files that
have arrived, since it reads the token table once, and is merged into a
document table (latest version per document); documents whose effective
date changed move their unigram counts from the old date to the new one, so a
late or re-ingested document is never counted twice and never dropped. A batch
writes only these changes; readers add them up.
Documents and counts change together, once both are written, and the streaming
checkpoint records which input files were processed, so a restart after a stop
at any point neither loses nor double-counts documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wortwerk.functions.text import clean_form
from wortwerk.plans.maintenance import DocumentTable
from wortwerk.session import scratch_path
from wortwerk.sources.tables import read_stream_table, read_table

COUNTS_SCHEMA = "date date, word string, freq bigint"


def word_count_delta(tokens: DataFrame, changes: DataFrame) -> DataFrame:
    """(date, word, freq) to add for moved documents: -count at the old date, +count at the new one."""
    toks = (tokens.join(changes.select("doc_id").distinct(), "doc_id", "left_semi")
            .dropDuplicates(["doc_id", "sent_id", "tok_idx"])
            .select("doc_id", clean_form(F.col("word")).alias("word")))
    per_doc = toks.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("c"))
    moves = changes.select("doc_id", F.explode(F.filter(F.array(
        F.struct(F.col("old_date").alias("date"), F.lit(-1).alias("sign")),
        F.struct(F.col("new_date").alias("date"), F.lit(1).alias("sign"))),
        lambda x: x["date"].isNotNull())).alias("mv"))
    return (per_doc.join(moves, "doc_id")
            .groupBy(F.col("mv.date").alias("date"), "word")
            .agg(F.sum(F.col("c") * F.col("mv.sign")).cast("long").alias("freq")))


def start_daily_word_counts(spark: SparkSession, base: str, out_dir: str, available_now: bool = True):
    """Start the stream over text_meta; returns the StreamingQuery.

    Output below ``out_dir``: ``states`` (documents and counts, for
    ``read_word_counts``) and ``_checkpoint`` (the stream's progress).
    """
    out = out_dir.rstrip("/")
    tokens = read_table(spark, base, "corpus_tokens")
    docs = DocumentTable(spark, f"{out}/states")

    def count(changes: DataFrame, folder: str) -> None:
        word_count_delta(tokens, changes).write.parquet(f"{folder}/counts")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        docs.merge(batch, count)

    stream = read_stream_table(spark, base, "text_meta")
    writer = (stream.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", f"{out}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_daily_word_counts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream to the end of the available input and return the counts table."""
    out = (out_dir or scratch_path(spark, "daily_word_counts")).rstrip("/")
    q = start_daily_word_counts(spark, base, out, available_now=True)
    q.awaitTermination()
    return read_word_counts(spark, out)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current (date, word, freq) below ``out_dir``."""
    changes = DocumentTable(spark, f"{out_dir.rstrip('/')}/states").table("counts", COUNTS_SCHEMA)
    return changes.groupBy("date", "word").agg(F.sum("freq").cast("long").alias("freq")).where("freq <> 0")


def compact_word_counts(spark: SparkSession, out_dir: str) -> None:
    """Write the counts of all batches so far as one table, while the stream isn't running."""
    docs = DocumentTable(spark, f"{out_dir.rstrip('/')}/states")
    docs.compact(lambda folder: read_word_counts(spark, out_dir).write.parquet(f"{folder}/counts"))
