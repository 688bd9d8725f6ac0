"""Streams take all files that have arrived in one batch, so their work follows the input and not its number of files."""

from __future__ import annotations

import os
import shutil

import pytest

from wortwerk.sources.tables import read_table
from wortwerk.streaming.word_counts import stream_daily_word_counts


def rows(df) -> list[str]:
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("stream, table, checkpoint", [
    (stream_daily_word_counts, "text_meta", "_checkpoint"),
])
def test_many_files_make_one_batch_with_the_same_result(spark, sf0001, scratch, stream, table, checkpoint):
    base = os.path.join(scratch, "split")
    read_table(spark, sf0001, table).repartition(4).write.parquet(f"{base}/{table}.parquet")
    if table == "text_meta":
        shutil.copy(f"{sf0001}/corpus_tokens.parquet", base)
    found = stream(spark, base, os.path.join(scratch, "out"))
    batches = os.listdir(os.path.join(scratch, "out", checkpoint, "commits"))
    assert [x for x in batches if x.isdigit()] == ["0"]
    assert rows(found) == rows(stream(spark, sf0001, os.path.join(scratch, "whole")))
