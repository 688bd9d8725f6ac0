"""Document metadata: combining metadata, archive sizes and the corpus catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOINED_COLUMNS = ["doc_id", "corpus", "url", "title", "pub_date", "ingested_at", "n_tokens", "n_sentences",
                  "info_url", "audience", "country", "city", "pub_form"]
CATALOGUE_ROWS = 100_000


def join_metadata(meta: DataFrame, sizes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Full outer join of metadata and sizes on doc_id, then of the catalogue on corpus.

    Rows are taken as given; null keys match nothing; the key columns carry the
    non-null side's value. The catalogue's url becomes ``info_url``. One corpus
    may hold a third of all documents, so a catalogue of usual size is broadcast
    and its unused rows are added afterwards, instead of a shuffle by corpus.
    """
    m = meta.alias("m")
    s = sizes.alias("s")
    first = m.join(s, F.col("m.doc_id") == F.col("s.doc_id"), "full").select(
        F.coalesce(F.col("m.doc_id"), F.col("s.doc_id")).alias("doc_id"),
        F.col("m.corpus").alias("corpus"), "m.url", "m.title", "m.pub_date", "m.ingested_at",
        "s.n_tokens", "s.n_sentences")
    info = catalogue.withColumnRenamed("url", "info_url")
    info = F.broadcast(info) if info.count() <= CATALOGUE_ROWS else info
    known = first.join(info, "corpus", "left")
    unused = info.join(known.select("corpus").distinct(), "corpus", "left_anti")
    return known.select(*JOINED_COLUMNS).unionByName(unused, allowMissingColumns=True).select(*JOINED_COLUMNS)
