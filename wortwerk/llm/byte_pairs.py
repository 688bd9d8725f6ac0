"""A byte-pair tokenizer from a file of ranks, loaded on the driver and shipped to the tasks."""

from __future__ import annotations

import base64
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken

from wortwerk.llm.text_arrays import joined_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Blanks as the pattern knows them, in runs that are too long for its matcher.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0  -     　]{5000,}")


def load_ranks(path: str) -> dict[bytes, int]:
    """Read lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(coder: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text, whatever runs of blanks it holds.

    The pattern takes a run of blanks as one token candidate, except for its last blank if a word follows.
    """
    ids, done = [], 0
    for run in LONG_BLANKS.finditer(text):
        stop = run.end() - (run.end() < len(text))
        ids += coder.encode_ordinary(text[done:run.start()])
        ids += coder._core_bpe.encode_single_piece(text[run.start():stop].encode())
        done = stop
    return ids + coder.encode_ordinary(text[done:])


def encode_texts(coder: tiktoken.Encoding, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and the n + 1 offsets between them; null counts as empty.

    A blank between two words always starts a new token, so texts are cut there and each distinct part is encoded
    once. Blanks of more than one byte may extend a run, so a blank with such bytes on both sides isn't cut.
    """
    raw, offsets = joined_bytes(texts)
    before, after = raw[:-2], raw[2:]
    cuts = np.flatnonzero((raw[1:-1] == 32) & (before > 32) & (after > 32) & ((before < 128) | (after < 128))) + 1
    starts = np.union1d(cuts, offsets[:-1][np.diff(offsets) > 0])
    bounds = np.append(starts, len(raw)).astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(raw)]).dictionary_encode()
    encoded = [encode_text(coder, part.decode()) for part in parts.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    ids = np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum())
    chosen = parts.indices.to_numpy()
    ends = np.concatenate(([0], np.cumsum(sizes[chosen])))
    first = np.concatenate(([0], np.cumsum(sizes)))[chosen]
    places = np.repeat(first - ends[:-1], sizes[chosen]) + np.arange(ends[-1])
    return ids[places], ends[np.searchsorted(starts, offsets)]
