"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema keeps column types stable whatever the files
hold and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_TOKENS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("sent_id", T.IntegerType()),
    T.StructField("tok_idx", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("pos", T.StringType()),
])

CORPUS_SENTENCES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("sent_id", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

TEXT_META = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("pub_date", T.DateType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TEXT_SIZE = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_sentences", T.LongType()),
])

SOURCE_INFO = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("audience", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("pub_form", T.StringType()),
])

LEXICON_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("segmentation", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("definition", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("source", T.StringType()),
])

VECTOR_LINES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("query_type", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

API_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

RESOURCE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "corpus_tokens": CORPUS_TOKENS,
    "corpus_sentences": CORPUS_SENTENCES,
    "text_meta": TEXT_META,
    "text_size": TEXT_SIZE,
    "source_info": SOURCE_INFO,
    "lexicon_entries": LEXICON_ENTRIES,
    "vector_lines": VECTOR_LINES,
    "search_responses": SEARCH_RESPONSES,
    "api_payloads": API_PAYLOADS,
    "resource_snapshots": RESOURCE_SNAPSHOTS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read input table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read input table ``name`` as a stream of Parquet files with its declared schema."""
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A file stream watches a folder; the glob filter keeps it to this table's file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
