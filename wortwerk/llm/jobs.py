"""The operators applied to the tables of a folder: ``job(spark, folder)`` returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wortwerk.llm.byte_pairs import load_ranks
from wortwerk.llm.chat_format import conversation_digests, format_turns
from wortwerk.llm.hard_negatives import mine_hard_negatives
from wortwerk.llm.labels import held_out
from wortwerk.llm.line_quality import fit_line_field, score_quality
from wortwerk.llm.prefix_trie import build_trie
from wortwerk.llm.quality_rules import judge, text_measures
from wortwerk.llm.secret_scan import BASE, scan_secrets
from wortwerk.llm.sentence_pieces import encode_pieces, load_pieces
from wortwerk.llm.sequence_packing import pack_pieces, token_pieces
from wortwerk.llm.source_mix import mix_sources
from wortwerk.llm.tables import stored
from wortwerk.llm.text_dedup import link_texts
from wortwerk.llm.token_counts import count_edited
from wortwerk.llm.toxicity import fit_toxicity, score_toxicity
from wortwerk.llm.vector_dedup import link_vectors

TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def formatted_conversations(conversations: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format chat turns to token ids and report, per conversation, what reading them back gives."""
    ranks = load_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    return conversation_digests(format_turns(conversations, ranks), ranks)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, each decoded again as a check."""
    return encode_pieces(_table(spark, folder, "documents"), load_pieces(_tokenizer_file("piece_bpe_32k.model", tokenizers)))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return judge(text_measures(docs).drop("text"))


def recounted_documents(edited: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Token counts of documents before and after their edits."""
    return count_edited(edited, load_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)))


def _scored(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from models of the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    return _scored(score_toxicity(docs, fit_toxicity(docs, _table(spark, folder, "labels"))), TOXIC_FROM)


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings."""
    return link_vectors(_table(spark, folder, "embeddings"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document, with a digest of those of the basic rules."""
    secrets, is_base = F.col("secrets"), lambda s: s["rule"].isin(*BASE)

    def count(rule: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["rule"] == rule)).cast("long").alias(f"n_{rule}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")

    return scan_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *map(count, BASE), F.sha2(listed(F.filter(secrets, is_base)), 256).alias("base_sha256"),
        listed(secrets).alias("spans"))


def text_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents."""
    return link_texts(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a field fitted on the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    return _scored(score_quality(docs, fit_line_field(docs, _table(spark, folder, "labels"))), GOOD_FROM)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").cast("long").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_repeats")).cast("long").alias("taken"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    ranks = load_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    pieces = token_pieces(_table(spark, folder, "documents"), ranks).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "token-pieces")).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Which first turns conversations share."""
    return build_trie(turns, conversations)
