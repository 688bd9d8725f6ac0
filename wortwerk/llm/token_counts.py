"""Token counts that follow edits without encoding a whole text again.

The text is cut into pre-tokens, which are encoded one by one, so counts add up. A document keeps a segment tree
over runs of pre-tokens, with characters and tokens summed at every node. An edit walks down to the runs it
touches, encodes these again with what bounds them, and corrects the sums above.
"""

from __future__ import annotations

import functools

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wortwerk.llm.byte_pairs import PATTERN, encode_text, tokenizer
from wortwerk.llm.text_arrays import small_batches

RUN = 16      # pre-tokens under one leaf
MOST = 4      # a leaf that an edit fills with more than so many runs is split
CONTEXT = 3   # characters after a pre-token that can decide where it ends
CACHED_PRE_TOKENS = 200_000


class TokenCounter:
    """Counts the tokens of pre-tokens, and of texts as trees."""

    def __init__(self, ranks: dict[bytes, int]):
        encoding = tokenizer(ranks)
        self.find = regex.compile(PATTERN)
        self.count = functools.lru_cache(CACHED_PRE_TOKENS)(lambda word: len(encode_text(encoding, word)))
        self.encoded = 0  # characters encoded so far

    def tokens(self, text: str) -> int:
        self.encoded += len(text)
        return sum(map(self.count, self.find.findall(text)))


class CountedText:
    """A text with its segment tree; node k has the children 2k and 2k + 1, and the root is 1."""

    def __init__(self, text: str, counter: TokenCounter):
        self.text, self.counter = text, counter
        words = counter.find.findall(text)
        counter.encoded += len(text)
        self._build(self._runs(words))

    def _runs(self, words: list[str]) -> list[tuple[int, int]]:
        """Characters and tokens of each leaf that the pre-tokens fill."""
        runs = (words[k:k + RUN] for k in range(0, len(words), RUN))
        return [(sum(map(len, run)), sum(map(self.counter.count, run))) for run in runs]

    def _build(self, runs: list[tuple[int, int]]) -> None:
        self.leaves = 1 << max(len(runs) - 1, 0).bit_length()
        self.chars, self.sums = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for k, (chars, tokens) in enumerate(runs, self.leaves):
            self.chars[k], self.sums[k] = chars, tokens
        for k in range(self.leaves - 1, 0, -1):
            self._add_up(k)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.sums[1]

    def _leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        self.chars[leaf], self.sums[leaf] = chars, tokens
        while leaf > 1:
            leaf //= 2
            self._add_up(leaf)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Replace the characters from ``start`` up to ``stop``.

        The leaf of the last pre-token that the edit could change is where encoding starts; it ends at the first old
        leaf border after the edit at which a new pre-token ends too. Much new text gets leaves of its own, for which
        the sums of all leaves are laid out anew but no other text is encoded.
        """
        size = len(self.text)
        start, stop = min(max(start, 0), size), min(max(stop, start, 0), size)
        first, begin = self._leaf(max(start - CONTEXT, 0))
        while begin and start - begin < CONTEXT:
            first, begin = self._leaf(begin - 1)
        last, end = self._leaf(max(stop - 1, begin))
        end += self.chars[last]
        self.text = self.text[:start] + new + self.text[stop:]
        shift = len(self.text) - size
        words, at = [], begin
        for match in self.counter.find.finditer(self.text, begin):
            words.append(match[0])
            at = match.end()
            while end + shift < at and last + 1 < 2 * self.leaves:
                last += 1
                end += self.chars[last]
            if at == end + shift and end >= stop:
                break
        self.counter.encoded += at - begin
        if len(words) > MOST * RUN:
            before, after = ([(self.chars[k], self.sums[k]) for k in leaves if self.chars[k]]
                             for leaves in (range(self.leaves, first), range(last + 1, 2 * self.leaves)))
            self._build(before + self._runs(words) + after)
            return
        for leaf in range(first + 1, last + 1):
            if self.chars[leaf]:
                self._set(leaf, 0, 0)
        self._set(first, at - begin, sum(map(self.counter.count, words)))


def count_edited(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens, edited_tokens, edited_chars, encoded_chars) for every row of (doc_id, text, edits).

    ``edits`` is array<struct<start, stop, text>>, applied in order, each to the result of those before it; places
    beyond the text are moved to its ends. ``encoded_chars`` is what the edits cost. Null texts count as empty, null
    edits as none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches):
        counter = TokenCounter(shared.value)
        for part in small_batches(batches, "text"):
            rows = []
            for text, edits in zip(part.column("text").to_pylist(), part.column("edits").to_pylist(), strict=True):
                tree = CountedText(text or "", counter)
                before, counter.encoded = tree.n_tokens, 0
                for edit in edits or []:
                    if edit and edit["start"] is not None and edit["stop"] is not None:
                        tree.replace(edit["start"], edit["stop"], edit["text"] or "")
                rows.append((before, tree.n_tokens, len(tree.text), counter.encoded))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            names = ("n_tokens", "edited_tokens", "edited_chars", "encoded_chars")
            yield pa.record_batch({"doc_id": part.column("doc_id")}
                                  | {name: pa.array(c, pa.int64()) for name, c in zip(names, columns, strict=True)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "edits").mapInArrow(
        count, f"doc_id {kind}, n_tokens long, edited_tokens long, edited_chars long, encoded_chars long")
