"""Recurring phrases, distances of slices, labelled sentences and plans, against brute force on small rows.

All words are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from wortwerk.operators.persons import labelled_sentences
from wortwerk.operators.search import Layer, SearchItem, explain_plan, search
from wortwerk.operators.slices import slice_distances

TOKENS = "doc_id long, sent_id int, tok_idx int, word string, lemma string, pos string"
FREQUENCIES = "slicing string, slice string, word string, lemma string, pos string, freq long"


def phrases_by_hand(rows):
    """Every sequence of every length counted, then those left out that a longer one of the same count contains."""
    sentences = defaultdict(dict)
    for doc, sent, at, word, *_ in rows:
        sentences[doc, sent][at] = word.strip()
    freq, documents = Counter(), defaultdict(set)
    for (doc, _), words in sentences.items():
        for start in words:
            end = start
            while end in words:
                end += 1
                if end - start >= 3:
                    sequence = tuple(words[i] for i in range(start, end))
                    freq[sequence] += 1
                    documents[sequence].add(doc)
    contained = {part for s, n in freq.items() for part in (s[1:], s[:-1]) if freq.get(part) == n}
    return {(s, len(s), n, len(documents[s])) for s, n in freq.items() if n > 1 and s not in contained}


def test_distances_equal_the_definition(spark):
    random.seed(8)
    rows = [("time", str(2019 + s), w, lemma, "NN", random.randrange(1, 50)) for s in range(4) for w in "abcdefgh" for lemma in "xy" if random.random() > 0.4]
    rows += [("time", "2030", "other", None, None, 5), ("time", "2031", "a", "x", "NN", 3), ("time", "2032", "a", "y", None, 8), ("all", "all", "a", "x", "NN", 9)]
    words = defaultdict(Counter)
    for _, s, w, _, _, n in (r for r in rows if r[0] == "time"):
        words[s][w] += n
    want = {}
    for a, b in combinations(sorted(words), 2):
        total = 0.0
        for w in words[a] | words[b]:
            p, q = words[a][w] / words[a].total(), words[b][w] / words[b].total()
            total += sum(x * math.log2(2 * x / (p + q)) for x in (p, q) if x)
        want[a, b] = (len(words[a].keys() & words[b].keys()), total / 2)
    got = slice_distances(spark.createDataFrame(rows, FREQUENCIES)).collect()
    assert {r.slicing for r in got} == {"time"} and len(got) == len(want)
    for r in got:
        assert (r.shared_words, r.divergence) == (want[r.slice_a, r.slice_b][0], pytest.approx(want[r.slice_a, r.slice_b][1], abs=1e-12))
    ends = {(r.slice_a, r.slice_b): r.divergence for r in got}
    assert ends["2031", "2032"] == 0 and ends["2030", "2031"] == 1


def test_labelled_sentences_by_hand(spark):
    rows = [(1, 0, 0, "Die", "die", "ART"), (1, 0, 1, "Malerinnen ", " Malerin", "NN"), (1, 0, 2, " ", None, None), (1, 0, 4, ".", ".", "$."),
            (1, 1, 0, "malerin", "malerin", "NN"), (2, 0, 0, "Maler", "Maler", "NN"), (2, 0, 1, "Maler", "Maler", "NN"), (2, 1, 0, "Haus", None, "NN")]
    nouns = spark.createDataFrame([("Malerin", "feminine"), ("Maler", "masculine")], "lemma string, gender string")
    got = labelled_sentences(nouns, spark.createDataFrame(rows + rows[:4], TOKENS)).collect()
    assert {(r.doc_id, r.sent_id, tuple(r.words), tuple(r.labels)) for r in got} == {
        (1, 0, ("Die", "Malerinnen", "", "."), (0, 1, 0, 0)), (2, 0, ("Maler", "Maler"), (1, 1))}
    assert len(got) == 2


def test_conditions_stand_below_the_exchange(spark, scratch):
    index = "n int, year int, date date, words array<string>, lemmas array<string>, tags array<string>, freq long"
    spark.createDataFrame([], index).write.parquet(f"{scratch}/index")
    norms = spark.createDataFrame([], "n int, date date, total long")
    found = search(spark.read.parquet(f"{scratch}/index"), norms, 1, [SearchItem(0, Layer.WORD, "die")])
    lines = [r.text for r in explain_plan(found).orderBy("line").collect()]
    tree = lines[: lines.index("")]
    exchange, conditions = (next(i for i, text in enumerate(tree) if step in text) for step in ("- Exchange", "- Filter"))
    assert exchange < conditions and any("words" in text and "die" in text for text in lines)
