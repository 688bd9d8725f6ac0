"""Tables that many jobs need, written once per state of the inputs and read from then on.

They lie below the shared checkpoint folder. Their folder's name follows from the inputs' sizes and times of change, so
new inputs get new tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wortwerk import __version__
from wortwerk.operators import ngrams, slices
from wortwerk.session import checkpoint_root
from wortwerk.sources.states import States, replace_table
from wortwerk.sources.tables import read_table, table_path

INDEX_SCHEMA = ("n int, year int, date date, words array<string>, lemmas array<string>, "
                "tags array<string>, freq bigint")
NORMS_SCHEMA = "n int, date date, total bigint"
FORM_SCHEMA = "year int, word string, lemma string, pos string"
SLICE_NGRAM_SCHEMA = "slicing string, slice string, n int, ngram string, freq bigint"
FREQUENCY_SCHEMA = "slicing string, slice string, word string, lemma string, pos string, freq bigint, rel_freq double"


def _stamp(spark: SparkSession, path: str) -> str:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = files.getContentSummary(hpath)
    return f"{path} {files.getFileStatus(hpath).getModificationTime()} {summary.getLength()} {summary.getFileCount()}"


def derived_path(spark: SparkSession, base: str, name: str, inputs: Sequence[str]) -> str:
    stamps = "\n".join([__version__, *(_stamp(spark, table_path(base, table)) for table in inputs)])
    return f"{checkpoint_root(spark).rstrip('/')}/derived/{hashlib.sha256(stamps.encode()).hexdigest()[:16]}/{name}"


def _derived(spark: SparkSession, base: str, name: str, inputs: Sequence[str], schema: str,
             build: Callable[..., DataFrame], partition_by: Sequence[str] = (), again: bool = False) -> DataFrame:
    """The table ``name``, built from the input tables if it isn't there yet or ``again`` is set."""
    states = States(spark, derived_path(spark, base, name, inputs))
    if again or not states.current():
        return replace_table(build(*(read_table(spark, base, table) for table in inputs)), states.path, partition_by)
    table = states.table("table", schema)
    return table.select(*spark.createDataFrame([], schema).columns)


def ngram_index(spark: SparkSession, base: str, again: bool = False) -> DataFrame:
    """The written daily n-gram index, in partitions of n and year."""
    return _derived(spark, base, "ngram_index", ("corpus_tokens", "text_meta"), INDEX_SCHEMA, ngrams.build_ngram_index, ("n", "year"), again)


def norms(spark: SparkSession, base: str, again: bool = False) -> DataFrame:
    """The written daily n-gram totals."""
    return _derived(spark, base, "norms", ("corpus_tokens", "text_meta"), NORMS_SCHEMA, ngrams.build_norms, (), again)


def form_lookup(spark: SparkSession, base: str, again: bool = False) -> DataFrame:
    """The written table of each form's lemma and tag per year."""
    return _derived(spark, base, "form_lookup", ("corpus_tokens", "text_meta"), FORM_SCHEMA, ngrams.build_form_lookup, ("year",), again)


def frequencies(spark: SparkSession, base: str, again: bool = False) -> DataFrame:
    """The written frequency table of every slice, in partitions of slicing."""
    return _derived(spark, base, "frequencies", ("corpus_tokens", "text_meta", "source_info"), FREQUENCY_SCHEMA,
                    slices.build_frequencies, ("slicing",), again)


def slice_ngrams(spark: SparkSession, base: str, n: int, slicing: str, again: bool = False) -> DataFrame:
    """The written counts of word-form n-grams in every slice of one slicing.

    Most long n-grams occur once, so a table of all slicings would repeat nearly every row for each of them.
    """
    return _derived(spark, base, f"slice_ngrams_{n}_{slicing}", ("corpus_tokens", "text_meta", "source_info"), SLICE_NGRAM_SCHEMA,
                    lambda *tables: slices.build_ngrams(*tables, (n,), (slicing,)), (), again)
