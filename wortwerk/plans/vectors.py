"""Jobs over the word-vector models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wortwerk.operators import vectors as vec
from wortwerk.plans.derived import derived_path
from wortwerk.sources.states import replace_table
from wortwerk.sources.tables import read_table
from wortwerk.sources.vectors import load_word_vectors as parse_vectors

MODEL = "full"
QUERY = "die"
PERIODS = ("p2019_20", "p2023_24")
QUERIES = ("die", "der", "und")


def word_vectors(spark: SparkSession, base: str) -> DataFrame:
    return parse_vectors(read_table(spark, base, "vector_lines"))


def load_word_vectors(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the vectors of all models, in partitions of model, and read them back."""
    return replace_table(word_vectors(spark, base), out_dir or derived_path(spark, base, "vectors", ("vector_lines",)), ("model",))


def model_vectors(spark: SparkSession, base: str, model: str = MODEL) -> DataFrame:
    return word_vectors(spark, base).where(F.col("model") == model).select("word", "vector")


def word_similarity(spark: SparkSession, base: str) -> DataFrame:
    return vec.similarity_to(model_vectors(spark, base), QUERY)


def most_similar(spark: SparkSession, base: str) -> DataFrame:
    return vec.most_similar(model_vectors(spark, base), vec.queries_frame(spark, QUERIES), 10)


def neighbour_graph(spark: SparkSession, base: str) -> DataFrame:
    return vec.neighbour_graph(model_vectors(spark, base), QUERY, 10)


def neighbour_projection(spark: SparkSession, base: str) -> DataFrame:
    return vec.neighbour_projection(model_vectors(spark, base), QUERY, 10).select("word", "rank", "x", "y")


def neighbour_drift(spark: SparkSession, base: str) -> DataFrame:
    return vec.neighbour_drift(word_vectors(spark, base), QUERY, 10, MODEL)


def approx_most_similar_all(spark: SparkSession, base: str) -> DataFrame:
    return vec.most_similar_all(model_vectors(spark, base), 10)


def usage_change(spark: SparkSession, base: str, word: str | None = None) -> DataFrame:
    """Change of usage between the first and the last period, of all words or of one."""
    return vec.usage_change(*(model_vectors(spark, base, model) for model in PERIODS), word=word)
