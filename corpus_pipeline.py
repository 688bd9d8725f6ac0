"""From raw documents to token ids: filter, drop near copies, mask secrets, mix sources, encode.

Each stage gets the documents that the one before it kept, and its result is written and read back, so a lost
executor never costs more than one stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wortwerk.llm.quality_rules import judge_quality
from wortwerk.llm.secret_scan import mask_secrets
from wortwerk.llm.sentence_pieces import encode_pieces, load_pieces
from wortwerk.llm.source_mix import mix_sources, repeated
from wortwerk.llm.tables import stored
from wortwerk.llm.text_dedup import drop_near_copies


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return mask_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeated(mix_sources(docs), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document of the mix."""
    return encode_pieces(docs, load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", keep_one_of_near_copies),
    ("secrets", hide_secrets),
    ("source mix", mix_to_weights),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
