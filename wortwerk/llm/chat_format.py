"""Chat turns as token ids with a loss mask.

Roles and texts are encoded apart from the template, whose marks are reserved ids, so no text can produce a mark.
In the written form, control strings inside texts get a backslash after their first character, and one more if
they already have some; taking one away restores the text.
"""

from __future__ import annotations

import hashlib
import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wortwerk.llm.byte_pairs import encode_text, tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The marks of this template, and those of other common ones, which no text should hold either.
CONTROLS = [TURN, TEXT, END, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
LEARNED_ROLE = "assistant"

_PLAIN = re.compile("|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\+{re.escape(c[1:])}" for c in CONTROLS))


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


class ChatTemplate:
    """Encodes and reads back turns; the reserved ids follow the vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tokenizer(ranks)
        free = max(ranks.values()) + 1
        self.marks = {TURN: free + 1, TEXT: free + 2, END: free + 3}
        self.names = {number: mark for mark, number in self.marks.items()}

    def encode(self, roles: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and loss mask of all turns end to end, and the n + 1 offsets of the turns."""
        pieces, learned = [], []
        for role, text in zip(roles, texts, strict=True):
            encode = partial(encode_text, self.encoding)
            pieces += [[self.marks[TURN]], encode(escape(role)), [self.marks[TEXT]], encode(escape(text)), [self.marks[END]]]
            learned += [0, 0, 0, int(role == LEARNED_ROLE), 0]
        ends = np.cumsum([0, *map(len, pieces)])
        steps = np.zeros(ends[-1] + 1, np.int32)  # +1 where a learned segment starts, -1 where it ends
        np.add.at(steps, ends[:-1], learned)
        np.subtract.at(steps, ends[1:], learned)
        ids = np.fromiter((number for piece in pieces for number in piece), np.int32, ends[-1])
        return ids, np.cumsum(steps[:-1]).astype(bool), ends[::5]

    def text_of(self, ids: list[int]) -> str:
        """The written form of ids, marks included."""
        out, start = [], 0
        for at in [*(k for k, number in enumerate(ids) if number in self.names), len(ids)]:
            out += [self.encoding.decode(ids[start:at]), self.names[ids[at]] if at < len(ids) else ""]
            start = at + 1
        return "".join(out)

    def read_turn(self, ids: list[int], mask: list[bool]) -> tuple[str, str, str]:
        """Role, text, and the text under the loss mask, all unescaped, from the ids of one turn."""
        middle = ids.index(self.marks[TEXT])
        learned = [number for number, use in zip(ids, mask, strict=True) if use]
        return tuple(unescape(self.encoding.decode(part)) for part in (ids[1:middle], ids[middle + 1:-1], learned))


def format_turns(conversations: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(conv_id, turn, role, text, token_ids, loss_mask) for every row; only the assistant's texts are learned.

    Each turn is complete by itself: those of a conversation, joined in order, are its formatted form, so even a
    conversation of any length never has to fit into one task. Null roles and texts count as empty.
    """
    shared = conversations.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches):
        template = ChatTemplate(shared.value)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                roles, texts = ([value or "" for value in part.column(c).to_pylist()] for c in ("role", "text"))
                ids, mask, ends = template.encode(roles, texts)
                offsets = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.ListArray.from_arrays(offsets, pa.array(mask))],
                    [*part.schema.names, "token_ids", "loss_mask"])

    chosen = conversations.select("conv_id", "turn", "role", "text")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema)
    return chosen.mapInArrow(encode, f"{kinds}, token_ids array<int>, loss_mask array<boolean>")


def conversation_digests(formatted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per conversation with digests of what its tokens say, read back from ids and mask alone.

    conv_id, n_turns, turns_sha256 of role, line break, text, line break per turn, loss_chars and loss_sha256 of the
    learned text, and formatted_chars of the written form. Turns are sorted by number, equal ones by role and text.
    A conversation's digest is fed turn by turn, so memory holds one batch however long it is.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(ranks)
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def digest(batches):
        template, current, kind = ChatTemplate(shared.value), None, None

        def row(state):
            conv, turns, whole, chars, learned, written = state
            return pa.record_batch([pa.array([v], t) for v, t in zip(
                (conv, turns, whole.hexdigest(), chars, learned.hexdigest(), written),
                (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)], list(names))

        for batch in batches:
            kind = batch.column("conv_id").type
            for conv, ids, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "token_ids", "loss_mask")), strict=True):
                if current is None or current[0] != conv:
                    if current is not None:
                        yield row(current)
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned = template.read_turn(ids, mask)
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(template.text_of(ids))
        if current is not None:
            yield row(current)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "token_ids", "loss_mask")
            .mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
