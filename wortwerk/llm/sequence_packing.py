"""Packing of documents into sequences of one length by hierarchical best fit.

Each task packs its own pieces: the longest first, each into the fullest sequence that still has room. Sequences that
are nearly full are done. The others are merged as if they were pieces, over more and more tasks' sequences at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wortwerk.llm.byte_pairs import encode_texts, tokenizer
from wortwerk.llm.tables import small, stored
from wortwerk.llm.text_arrays import small_batches

LENGTH = 1024       # tokens of a sequence
END = 2             # the id after each document
NEARLY_FULL = 8     # a sequence with less room than this is done
MERGED = 32         # groups of sequences that one task merges
CHUNK_BYTES = 100_000_000
_TASK_BITS = 40     # sequence ids: the task, then the number within it


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], length: int = LENGTH) -> DataFrame:
    """(doc_id, piece, start, length, ids): the tokens of every row of (doc_id, text), with an end id, in pieces.

    ``ids`` are little-endian 32-bit numbers. Documents of up to ``length`` tokens stay whole; of longer ones all pieces
    but the first have that length. A null text counts as empty and gives the end id alone; a null doc_id stays null, and
    repeated rows are pieces of their own. Further columns of ``docs`` are left out.
    """
    def cut(batches):
        coder = tokenizer(ranks)
        for part in small_batches(batches, "text", 8_000_000):
            found, ends = encode_texts(coder, part.column("text"))
            ids = np.insert(found, ends[1:], END).astype("<u4")
            sizes = np.diff(ends) + 1
            pieces = -(-sizes // length)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = sizes - (pieces - 1) * length
            start = np.where(number == 0, 0, first[doc] + (number - 1) * length)
            lengths = np.where(number == 0, first[doc], length)
            bounds = np.concatenate(([0], np.cumsum(lengths * 4))).astype(np.int32)
            yield pa.record_batch({
                "doc_id": part.column("doc_id").take(pa.array(doc)), "piece": number.astype(np.int32), "start": start,
                "length": lengths.astype(np.int32),
                "ids": pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length int, ids binary"))


class Open:
    """Sequences that still have room, by how much."""

    def __init__(self, length: int):
        self.by_room: list[list] = [[] for _ in range(length + 1)]
        self.rooms = 0  # bit r is set if some sequence has room for r tokens

    def add(self, room: int, sequence) -> None:
        if room:
            self.by_room[room].append(sequence)
            self.rooms |= 1 << room

    def take(self, size: int):
        """Remove and return (room, sequence) with the least room for ``size`` tokens, or None."""
        fitting = self.rooms >> size
        if not fitting:
            return None
        room = size + (fitting & -fitting).bit_length() - 1
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        return room, sequence


def best_fit(sizes: np.ndarray, sequences: Open, length: int, next_id: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, longest first, and the next unused id."""
    ids, offsets = np.empty(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    full = int((sizes == length).sum())
    ids[order[:full]] = np.arange(next_id, next_id + full)
    next_id += full
    for at, size in zip(order[full:].tolist(), sizes[order[full:]].tolist(), strict=True):
        found = sequences.take(size)
        if found is None:
            room, name = length, next_id
            next_id += 1
        else:
            room, name = found
        ids[at], offsets[at] = name, length - room
        sequences.add(room - size, name)
    return ids, offsets, next_id


def _pack_locally(pieces: DataFrame, length: int) -> DataFrame:
    def pack(batches):
        sequences, next_id = Open(length), TaskContext.get().partitionId() << _TASK_BITS
        held, size = [], 0

        def packed():
            nonlocal next_id
            table = pa.Table.from_batches(held).combine_chunks()
            ids, offsets, next_id = best_fit(table.column("length").to_numpy().astype(np.int64), sequences, length, next_id)
            return table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets)).to_batches()

        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > CHUNK_BYTES:
                yield from packed()
                held, size = [], 0
        if held:
            yield from packed()

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.mapInArrow(pack, schema)


def _merge_round(bins: DataFrame, length: int) -> DataFrame:
    """Fit the sequences (part, sequence_id, filled) of each part into each other."""
    def merge(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["filled", "sequence_id"], ascending=[False, True])
        names, sizes = block["sequence_id"].to_numpy(), block["filled"].to_numpy()
        hosts, offsets, _ = best_fit(sizes, Open(length), length, 0)
        owner = np.full(len(names), -1, np.int64)
        owner[hosts[offsets == 0]] = names[offsets == 0]
        filled = np.bincount(hosts, sizes, len(names)).astype(np.int64)
        return pd.DataFrame({"part": block["part"], "sequence_id": names, "host": owner[hosts], "shift": offsets, "filled": filled[hosts]})

    return bins.groupBy("part").applyInPandas(merge, "part long, sequence_id long, host long, shift long, filled long")


def pack_pieces(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``pieces`` with the ``sequence_id`` that each is in and its ``offset`` there.

    ``pieces`` needs a column ``length`` from 1 to the length of a sequence; other columns stay as they are. The pieces
    of a sequence follow each other without gaps from 0. Each task leaves at most one sequence that is half full or
    less, since its first piece would have fitted elsewhere. So a merge moves at most one sequence of each group, and
    for each size it needs no more hosts than there are groups.
    """
    clash = {"sequence_id", "offset"} & set(pieces.columns)
    if clash:
        raise ValueError(f"rename the columns {sorted(clash)}; packing adds columns of these names")
    placed = stored(_pack_locally(pieces, length), "packed-pieces")
    bins = (placed.groupBy("sequence_id").agg(F.sum("length").cast("long").alias("filled")).where(F.col("filled") <= length - NEARLY_FULL)
            .withColumn("part", F.shiftright("sequence_id", _TASK_BITS)))
    moves = None
    while True:
        rank = F.row_number().over(Window.partitionBy("part", "filled").orderBy("sequence_id"))
        bins = bins.withColumn("rank", rank).where(F.col("rank") <= MERGED).withColumn("part", F.shiftright("part", MERGED.bit_length() - 1))
        merged = stored(_merge_round(bins.select("part", "sequence_id", "filled"), length), "merged-sequences")
        moved = merged.where("host <> sequence_id").select("sequence_id", "host", "shift")
        if moves is not None:
            later = moved.toDF("host", "last", "more")
            moved = moved.unionByName(moves.join(later, "host", "left").select(
                "sequence_id", F.coalesce("last", "host").alias("host"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")))
        moves = stored(moved, "sequence-moves")
        if not merged.where("part > 0").take(1):
            break
        bins = merged.where("host = sequence_id").select("part", "sequence_id", "filled")
    moved = F.col("host").isNotNull()
    return (placed.join(small(moves), "sequence_id", "left")
            .withColumn("offset", F.when(moved, F.col("offset") + F.col("shift")).otherwise(F.col("offset")))
            .withColumn("sequence_id", F.coalesce("host", "sequence_id")).select(*placed.columns))


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], length: int = LENGTH) -> DataFrame:
    """Token pieces of all documents, with their ids, packed into sequences of at most ``length`` tokens."""
    return pack_pieces(token_pieces(docs, ranks, length), length)
