"""Find secrets with one automaton for all rules, and mask them.

The rules' expressions become one deterministic automaton by subset construction, minimised into a flat
transition array. Each text is read byte by byte once. Only a line on which the automaton accepts is looked at
again, with the accepted rules alone, for the exact spans. Every rule fails at a line break, so lines stand alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortwerk.llm.text_arrays import small_batches

#: Name, expression, whether letters match in either case, and the least length of the last group.
RULES = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 6),
    ("access", r"AKIA([A-Z0-9]+)", False, 16),
    ("hex", r"([0-9a-f]+)", False, 24),
    ("forge", r"gh[pousr]_([A-Za-z0-9]+)", False, 36),
    ("chat", r"xox[abprs]-([A-Za-z0-9-]+)", False, 16),
    ("key_file", r"-----BEGIN [A-Z ]*PRIVATE KEY(-----)", False, 5),
]
BASE = ("assign", "access", "hex")
MASK = "[secret]"


class _Expression:
    """A nondeterministic automaton for the part of the expression syntax that the rules use."""

    def __init__(self, any_case: bool):
        self.any_case = any_case
        self.moves: list[list[tuple[frozenset[int] | None, int]]] = []

    def state(self) -> int:
        self.moves.append([])
        return len(self.moves) - 1

    def chars(self, found: set[int]) -> frozenset[int]:
        if self.any_case:
            found |= {c ^ 32 for c in found if chr(c).isascii() and chr(c).isalpha()}
        return frozenset(found)

    def either(self, text: str, at: int, start: int) -> tuple[int, int]:
        """Read alternatives up to a closing bracket; returns the place after them and their common end state."""
        end = self.state()
        while True:
            here = start
            while at < len(text) and text[at] not in "|)":
                at, here = self.item(text, at, here)
            self.moves[here].append((None, end))
            if at == len(text) or text[at] == ")":
                return at, end
            at += 1

    def item(self, text: str, at: int, start: int) -> tuple[int, int]:
        """Read one character, set or group with its repetition."""
        enter = self.state()
        self.moves[start].append((None, enter))
        if text[at] == "(":
            at, leave = self.either(text, at + 1, enter)
            at += 1
        else:
            at, found = self.one(text, at)
            leave = self.state()
            self.moves[enter].append((self.chars(found), leave))
        sign = text[at] if at < len(text) else ""
        if sign == "{":  # {n,} after a set: n - 1 more of it, then any number
            close = text.index(",}", at)
            for _ in range(int(text[at + 1:close]) - 1):
                start, leave = leave, self.state()
                self.moves[start].append((self.chars(found), leave))
            self.moves[leave].append((self.chars(found), leave))
            return close + 2, leave
        if sign and sign in "?*+":
            at += 1
            if sign in "?*":
                self.moves[enter].append((None, leave))
            if sign in "*+":
                self.moves[leave].append((None, enter))
        return at, leave

    def one(self, text: str, at: int) -> tuple[int, set[int]]:
        if text[at] == "[":
            at, found = at + 1, set()
            while text[at] != "]":
                at, low = self.letter(text, at)
                high = low
                if text[at] == "-" and text[at + 1] != "]":
                    at, high = self.letter(text, at + 1)
                found |= set(range(low, high + 1))
            return at + 1, found
        at, code = self.letter(text, at)
        return at, {code}

    @staticmethod
    def letter(text: str, at: int) -> tuple[int, int]:
        if text.startswith("\\x", at):
            return at + 4, int(text[at + 2:at + 4], 16)
        at += text[at] == "\\"
        return at + 1, ord(text[at])


@dataclass
class Automaton:
    """``moves[256 * state + byte]`` is 256 times the next state; states from ``accepting`` on accept ``rules``."""

    moves: list[int]
    accepting: int
    rules: dict[int, tuple[int, ...]]


def _closure(moves, states) -> frozenset[int]:
    found, todo = set(states), list(states)
    while todo:
        for chars, target in moves[todo.pop()]:
            if chars is None and target not in found:
                found.add(target)
                todo.append(target)
    return frozenset(found)


def compile_rules(rules=RULES) -> Automaton:
    """One automaton that accepts wherever a match of any rule, begun anywhere, may end.

    It counts the least length only for a rule without a distinctive beginning, since counting multiplies states.
    """
    moves, starts, ends = [], [], {}
    for number, (_, text, any_case, least) in enumerate(rules):
        own = _Expression(any_case)
        counted = text.replace("]+)", f"]{{{least},}})") if text.startswith("([") else text
        _, end = own.either(counted, 0, own.state())
        shift = len(moves)
        moves += [[(chars, target + shift) for chars, target in state] for state in own.moves]
        starts.append(shift)
        ends[end + shift] = number
    sets = {chars for state in moves for chars, _ in state if chars}
    kinds = {}  # bytes that no rule tells apart share a column
    column = [kinds.setdefault(tuple(byte in chars for chars in sets), len(kinds)) for byte in range(256)]
    sample = [column.index(k) for k in range(len(kinds))]

    first = _closure(moves, starts)
    known, table, todo = {first: 0}, [], [first]
    for states in todo:
        row = []
        for byte in sample:
            target = first | _closure(moves, {t for s in states for chars, t in moves[s] if chars and byte in chars})
            if target not in known:
                known[target] = len(known)
                todo.append(target)
            row.append(known[target])
        table.append(row)
    accepts = [tuple(sorted(ends[s] for s in states if s in ends)) for states in todo]

    numbers = {}
    block = [numbers.setdefault(kind, len(numbers)) for kind in accepts]
    while True:  # states that lead to different blocks part until none do
        numbers, before = {}, len(numbers)
        block = [numbers.setdefault((block[s], *[block[t] for t in row]), len(numbers)) for s, row in enumerate(table)]
        if len(numbers) == before:
            break
    chosen = {b: s for s, b in reversed(list(enumerate(block)))}
    ranked = sorted(chosen, key=lambda b: (bool(accepts[chosen[b]]), b))
    place = {b: 256 * k for k, b in enumerate(ranked)}
    flat = [place[block[table[chosen[b]][column[byte]]]] for b in ranked for byte in range(256)]
    found = {place[b]: accepts[chosen[b]] for b in ranked if accepts[chosen[b]]}
    if any(flat[10::256]):
        raise ValueError("a rule goes on after a line break")
    return Automaton(flat, min(found, default=len(flat)), found)


class Scanner:
    """Finds the spans of all rules in a text; made once per task from the shipped automaton."""

    def __init__(self, automaton: Automaton, rules=RULES):
        self.automaton = automaton
        self.rules = [(name, re.compile(text.encode(), re.IGNORECASE if any_case else 0), least)
                      for name, text, any_case, least in rules]

    def spans(self, data: bytes) -> list[tuple[int, int, str]]:
        """(start, end, rule) in characters, by start and then in the order of the rules.

        Matches of one rule are leftmost and don't overlap; too short ones are dropped. Those of different rules may.
        Time grows with the length of the text, whatever its lines are like.
        """
        moves, accepting, kinds = self.automaton.moves, self.automaton.accepting, self.automaton.rules
        state, end, lines = 0, -1, []
        for at, byte in enumerate(data):
            state = moves[state + byte]
            if state >= accepting:
                if at > end:  # the first hit on its line
                    line = data.rfind(b"\n", max(end, 0), at) + 1 or max(end, 0)
                    end = data.find(b"\n", at)
                    end = end if end >= 0 else len(data)
                    lines.append((line, end, set()))
                lines[-1][2].update(kinds[state])
        found, done, shift = [], 0, 0
        for line, end, numbers in lines:
            text = data[line:end]
            done, shift = line, shift + len(data[done:line].decode())
            for number in numbers:
                name, expression, least = self.rules[number]
                before, start = 0, shift
                for match in expression.finditer(text):
                    if len(match[match.lastindex]) >= least:
                        before, start = match.start(), start + len(text[before:match.start()].decode())
                        found.append((start, number, start + len(match[0]), name))
        return [(start, end, name) for start, _, end, name in sorted(found)]


def scan_secrets(docs: DataFrame, rules=RULES) -> DataFrame:
    """(doc_id, secrets) for every row: all spans as array<struct<start, end, rule>>, in characters.

    Null and empty texts have none. Repeated rows are scanned alike; null ids stay.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(compile_rules(rules))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("rule", pa.string())]))

    def scan(batches):
        scanner = Scanner(automaton.value, rules)
        for part in small_batches(batches, "text"):
            found = [[{"start": a, "end": b, "rule": name} for a, b, name in scanner.spans(text)] if text else []
                     for text in part.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"doc_id": part.column("doc_id"), "secrets": pa.array(found, spans)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, secrets array<struct<start:int,end:int,rule:string>>")


def mask_secrets(docs: DataFrame, rules=RULES) -> DataFrame:
    """All rows and columns of ``docs``, with every secret in ``text`` replaced by a mask; ``n_chars`` follows.

    Overlapping secrets get one mask. Texts without secrets, null ones included, stay as they are.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(compile_rules(rules))
    schema = docs.schema

    def masked(scanner: Scanner, text: str | None) -> str | None:
        if not text:
            return text
        out, done = [], 0
        for start, end, _ in scanner.spans(text.encode()):
            if start >= done:
                out += [text[done:start], MASK]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def mask(batches):
        scanner = Scanner(automaton.value, rules)
        for part in small_batches(batches, "text"):
            at = part.schema.get_field_index("text")
            new = pa.array([masked(scanner, text) for text in part.column("text").to_pylist()], pa.string())
            yield part.set_column(at, "text", new)

    out = docs.mapInArrow(mask, schema)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
