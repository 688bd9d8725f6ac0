"""SentencePiece encoding by the best-scoring pieces, and exact decoding.

An Aho-Corasick automaton over all pieces reports, at each character, every piece that ends there; one pass
keeps the best score up to each position. Pieces never go on after a blank mark, so a text falls into words that
are encoded alone, and repeated words come from a cache.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wortwerk.llm.text_arrays import small_batches

MARK = "▁"  # stands for a blank in pieces
CACHED_WORDS = 300_000
SHIFT = 100
LETTERS_BEFORE_STOP = "[A-Za-z\u00c0-\u024f]+(?=[.,;:!?|])"


@dataclass
class Pieces:
    """The ordinary pieces with ids and scores, and the id of each single byte."""

    pieces: list[tuple[str, int, float]]
    first_byte: int
    size: int


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model that falls back to bytes.

    Models trained by merging store the rank of each merge instead of a score; ranks become the log-probabilities
    of a shifted Zipf's law, so that few and frequent pieces win.
    """
    model = SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    plain = [k for k in range(size) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    scores = {k: model.get_score(k) for k in plain}
    ranks = sum(score == int(score) for score in scores.values()) > len(scores) / 2
    total = np.log(len(plain) / SHIFT + 1)
    pieces = [(model.id_to_piece(k), k, -float(np.log((n + SHIFT) * total)) if ranks else scores[k]) for n, k in enumerate(plain)]
    first_byte = model.piece_to_id("<0x00>")
    if not model.is_byte(first_byte) or any(MARK in piece.lstrip(MARK) or "\n" in piece for piece, _, _ in pieces):
        raise ValueError("the model needs single bytes, and pieces within words and lines")
    return Pieces(pieces, first_byte, size)


class PieceCoder:
    """Encodes and decodes texts; made once per task."""

    def __init__(self, vocabulary: Pieces):
        self.first_byte = vocabulary.first_byte
        self.automaton = ahocorasick.Automaton()
        self.bytes_of = [b""] * vocabulary.size
        for piece, number, score in vocabulary.pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), number, score))
                self.bytes_of[number] = piece.replace(MARK, " ").encode()
        for byte in range(256):
            self.bytes_of[self.first_byte + byte] = bytes([byte])
        self.automaton.make_automaton()
        self.unknown = min(score for _, _, score in vocabulary.pieces) - 10
        pieces = [piece for piece, _, _ in vocabulary.pieces]
        words = [r" *[^ \n]+", " +", r"\n"]
        if not any(re.search(LETTERS_BEFORE_STOP, piece) for piece in pieces):
            words.insert(0, " *" + LETTERS_BEFORE_STOP)
        self.words = re.compile("|".join(words))
        self.encode_word = functools.lru_cache(CACHED_WORDS)(self._best_pieces)

    def _best_pieces(self, word: str) -> bytes:
        """The ids of a word's best pieces, packed as 32-bit numbers."""
        size = len(word)
        marked = word.replace(MARK, "\0").replace(" ", MARK)  # a mark in the text itself is spelled in bytes
        best, back = [0.0] * (size + 1), [None] * (size + 1)
        reached = 0
        for end, (length, number, score) in self.automaton.iter(marked):
            end += 1
            while reached < end - 1:  # characters at which no piece ends
                reached += 1
                if back[reached] is None:
                    best[reached] = best[reached - 1] + self.unknown
            if reached < end:
                reached = end
                best[end] = best[end - 1] + self.unknown
            score += best[end - length]
            if score > best[end]:
                best[end], back[end] = score, (length, number)
        ids, at = [], size
        while at:
            if back[at] is None:
                ids += [self.first_byte + byte for byte in reversed(word[at - 1].encode())]
                at -= 1
            else:
                ids.append(back[at][1])
                at -= back[at][0]
        return np.array(ids[::-1], np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed; as in SentencePiece a blank is put before it. An empty text has none."""
        return b"".join(map(self.encode_word, self.words.findall(" " + text))) if text else b""

    def decode(self, ids: list[int]) -> str:
        """The exact text that was encoded."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()


def encode_pieces(docs: DataFrame, vocabulary: Pieces) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, restored) for every row.

    ``restored`` says whether decoding gives back the text. Null texts have null ids and count 0; empty ones have
    no ids. Any other text can be encoded, since characters without a piece are spelled in bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        coder = PieceCoder(shared.value)
        for part in small_batches(batches, "text", 2_000_000):
            texts = part.column("text").to_pylist()
            packed = [coder.encode(text) if text else b"" for text in texts]
            sizes = np.array([len(ids) // 4 for ids in packed], np.int32)
            restored = [coder.decode(np.frombuffer(ids, np.int32).tolist()) == (text or "")
                        for ids, text in zip(packed, texts, strict=True)]
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32),
                               mask=np.array([text is None for text in texts] + [False]))
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "piece_ids": ids, "n_pieces": sizes, "restored": restored})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece_ids array<int>, n_pieces int, restored boolean")


def decode_pieces(encoded: DataFrame, vocabulary: Pieces) -> DataFrame:
    """(doc_id, text) from (doc_id, piece_ids); null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches):
        coder = PieceCoder(shared.value)
        for batch in batches:
            texts = [None if ids is None else coder.decode(ids) for ids in batch.column("piece_ids").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, f"doc_id {kind}, text string")
