"""Document quality from a linear-chain conditional random field that labels every line good or bad.

A line is described by its own make-up and that of the lines before and after it. Forward and backward sums
give each line's probability of being bad; their mean, weighted by line length, is the document's share of bad
text, which a fitted scale turns into a probability of the label 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wortwerk.llm.labels import fit_logistic, labelled_sample, logistic
from wortwerk.llm.text_arrays import joined_bytes, mix, small_batches, word_spans

FIT_ROWS = 6_000   # labelled documents that the field and the scale are fitted on, at most
FIT_LINES = 64     # fitting cuts longer documents into stretches of so many lines; scoring never does
STEPS = [0.005, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5]
LENGTHS = [5, 20, 60, 200, 600, 2000]

KINDS = {
    "symbols": b"#*$%&|<>{}[]\\^~=+_@",
    "digits": b"0123456789",
    "capitals": bytes(range(65, 91)),
    "marks": b".,;:!?\"'()-",
    "shouts": b"!?",
    "blanks": b" \t\r",
    "others": bytes(range(128, 256)),
}
OWN = len(KINDS) * len(STEPS) + len(LENGTHS) + 1  # features of a line by itself
AT_ONCE = 65_536  # lines whose features are turned into numbers at a time


@dataclass
class LineField:
    """Weights of the field: features of a bad line, score of each pair of neighbouring labels, and the scale."""

    line: np.ndarray
    pair: np.ndarray
    scale: np.ndarray


def line_makeup(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Yes/no features of every line by itself, its bytes, and the n + 1 offsets of the texts among the lines."""
    raw, offsets = joined_bytes(texts)
    breaks = np.flatnonzero(raw == 10) + 1
    starts = np.unique(np.concatenate((offsets[:-1][np.diff(offsets) > 0], breaks[breaks < len(raw)])))
    lines = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros((0, OWN), bool), np.zeros(0), lines
    sizes = np.diff(np.append(starts, len(raw)))
    own = np.empty((len(starts), OWN), bool)
    for k, kind in enumerate(KINDS.values()):
        table = np.zeros(256, np.int32)
        table[list(kind)] = 1
        own[:, k * len(STEPS):(k + 1) * len(STEPS)] = np.greater.outer(np.add.reduceat(table[raw], starts) / sizes, STEPS)
    codes = mix(np.arange(2, 258, dtype=np.uint64))
    codes[10] = 0
    begins, _, hashes, _ = word_spans(raw, offsets, codes)
    keys = np.zeros(len(starts), np.uint64)
    keys[np.searchsorted(starts, begins, "right") - 1] = hashes
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(lines))
    _, first, index = np.unique(mix(keys + doc.astype(np.uint64)), return_index=True, return_inverse=True)
    own[:, -1 - len(LENGTHS):-1] = np.greater.outer(sizes, LENGTHS)
    own[:, -1] = (first[index] != np.arange(len(starts))) & (keys != 0)
    return own, sizes.astype(np.float64), lines


def _inner(lines: np.ndarray) -> np.ndarray:
    """Whether each line follows another one of its text."""
    follows = np.ones(lines[-1], bool)
    follows[lines[:-1][np.diff(lines) > 0]] = False
    return follows[1:]


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``line_makeup`` with the features of the lines before and after each line, and a constant."""
    own, sizes, lines = line_makeup(texts)
    before, after, same = np.zeros_like(own), np.zeros_like(own), _inner(lines)
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return np.hstack((own, before, after, np.ones((len(own), 1), bool))).astype(np.float32), sizes, lines


def line_scores(own: np.ndarray, lines: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The features of ``line_features`` times their weights, without laying out those of neighbouring lines."""
    parts = np.concatenate([own[k:k + AT_ONCE] @ weights[:-1].reshape(3, OWN).T for k in range(0, len(own), AT_ONCE)])
    score, same = parts[:, 0] + weights[-1], _inner(lines)
    score[1:][same] += parts[:-1, 1][same]
    score[:-1][same] += parts[1:, 2][same]
    return score


def _width() -> int:
    return 3 * OWN + 1


def marginals(bad: np.ndarray, pair: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is bad, and the expected number of each pair of neighbouring labels.

    All documents advance together, line by line, so the work in Python grows with the longest document only.
    """
    sizes = np.diff(lines)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = lines[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), "left")
    score = np.exp(np.stack((np.zeros(len(bad)), np.clip(bad, -30, 30)), 1))
    step = np.exp(pair)
    ahead, back = np.ones((len(bad), 2)), np.ones((len(bad), 2))
    for t in range(longest):
        at = starts[:active[t]] + t
        value = score[at] * (ahead[at - 1] @ step if t else 1)
        ahead[at] = value / value.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        value = (score[at + 1] * back[at + 1]) @ step.T
        back[at] = value / value.sum(1, keepdims=True)
    both = ahead * back
    first = np.ones(len(bad), bool)
    first[lines[:-1][np.diff(lines) > 0]] = False
    at = np.flatnonzero(first)
    pairs = ahead[at - 1][:, :, None] * step * (score[at] * back[at])[:, None, :]
    return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def fit_field(features: np.ndarray, bad: np.ndarray, lines: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights that maximise the likelihood of the line labels, by gradient steps scaled per weight."""
    line, pair = np.zeros(features.shape[1]), np.zeros((2, 2))
    first = np.ones(len(bad), bool)
    first[lines[:-1][np.diff(lines) > 0]] = False
    at = np.flatnonzero(first)
    seen = np.zeros((2, 2))
    np.add.at(seen, (bad[at - 1].astype(int), bad[at].astype(int)), 1)
    mean, spread = np.zeros(len(line) + 4), np.zeros(len(line) + 4)
    for k in range(1, rounds + 1):
        expected, pairs = marginals(features @ line, pair, lines)
        slope = np.concatenate((features.T @ (bad - expected) / len(bad) - 1e-4 * line,
                                ((seen - pairs) / len(bad) - 1e-4 * pair).ravel()))
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = 0.1 * mean / (1 - 0.9 ** k) / (np.sqrt(spread / (1 - 0.99 ** k)) + 1e-6)
        line, pair = line + move[:-4], pair + move[-4:].reshape(2, 2)
    return line, pair


def bad_share(field: LineField, texts: pa.Array) -> np.ndarray:
    """Per text, the length-weighted mean probability of a bad line; 1 for texts without any line."""
    own, sizes, lines = line_makeup(texts)
    bad, _ = marginals(line_scores(own, lines, field.line), field.pair, lines) if len(own) else (np.zeros(0), None)
    parts = np.concatenate(([0.0], np.cumsum(bad * sizes)))
    total = np.concatenate(([0.0], np.cumsum(sizes)))
    weight = total[lines[1:]] - total[lines[:-1]]
    return np.where(weight > 0, (parts[lines[1:]] - parts[lines[:-1]]) / np.maximum(weight, 1), 1.0)


def fit_line_field(docs: DataFrame, labels: DataFrame, label: str = "quality", fit_rows: int = FIT_ROWS) -> LineField:
    """Fit the field on three quarters of a bounded labelled sample and the scale on the last quarter.

    Documents carry labels, lines do not: lines start with the label of their document, and after a first fit
    those of bad documents that look good are relabelled and the field is fitted again. The tasks turn texts
    into yes/no features, packed to bits; only these reach the driver.
    """
    sample = labelled_sample(docs, labels, label, fit_rows)

    def describe(batches):
        for part in small_batches(batches, "text"):
            features, sizes, lines = line_features(part.column("text"))
            bits = np.packbits(features.astype(bool), axis=1)
            doc = np.repeat(np.arange(part.num_rows), np.diff(lines))
            place = np.arange(len(doc)) - lines[:-1][doc]
            good = part.column("label").to_numpy()[doc]
            cut = (place % FIT_LINES == 0).astype(np.int32)
            yield pa.record_batch({"bits": pa.array(list(map(bytes, bits)), pa.binary()), "good": pa.array(good, pa.int32()),
                                   "cut": pa.array(cut, pa.int32())})

    found = sample.where("part < 3").mapInArrow(describe, "bits binary, good int, cut int").toArrow()
    field = LineField(np.zeros(_width()), np.zeros((2, 2)), np.zeros(2))
    if found.num_rows:
        bits = np.frombuffer(b"".join(found.column("bits").to_pylist()), np.uint8).reshape(found.num_rows, -1)
        features = np.unpackbits(bits, axis=1)[:, :_width()].astype(np.float32)
        lines = np.append(np.flatnonzero(found.column("cut").to_numpy()), found.num_rows)
        of_bad = found.column("good").to_numpy() == 0
        bad = of_bad.astype(float)
        for _ in range(2):
            field.line, field.pair = fit_field(features, bad, lines)
            bad = (of_bad & (marginals(features @ field.line, field.pair, lines)[0] >= 0.5)).astype(float)
    shared = sample.sparkSession.sparkContext.broadcast(field)

    def shares(batches):
        for part in small_batches(batches, "text"):
            yield pa.record_batch({"x": bad_share(shared.value, part.column("text")), "y": part.column("label")})

    rest = sample.where("part = 3").mapInArrow(shares, "x double, y int").toArrow()
    field.scale = fit_logistic(_scaled(rest.column("x").to_numpy()), rest.column("y").to_numpy())
    return field


def _scaled(share: np.ndarray) -> np.ndarray:
    return np.log((share + 0.01) / (1.01 - share))[:, None]


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) for every row: the probability that the document is good.

    Null and empty texts have no good line and get the score of wholly bad text. Repeated rows get equal
    scores, null ids stay, and other columns are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches):
        for part in small_batches(batches, "text"):
            share = bad_share(shared.value, part.column("text"))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "score": logistic(_scaled(share), shared.value.scale)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
