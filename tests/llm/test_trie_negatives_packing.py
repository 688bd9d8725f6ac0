"""The conversation trie, hard negatives and sequence packing against brute force, on small rows made here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wortwerk.llm.byte_pairs import encode_text, encode_texts, load_ranks, tokenizer
from wortwerk.llm.chat_format import ChatTemplate
from wortwerk.llm.hard_negatives import mine_hard_negatives, search_tree, spanning_tree
from wortwerk.llm.prefix_trie import Node, build_trie, insert, turn_nodes
from wortwerk.llm.sequence_packing import END, pack_documents, pack_pieces
from wortwerk.llm.source_mix import mix_sources
from wortwerk.llm.token_counts import CountedText, TokenCounter

TURNS = "conv_id long, turn long, role string, text string, depth string"


# Trie -----------------------------------------------------------------------------------------

def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    """The trie's rows from a plain dictionary of prefixes."""
    members, ends = {}, {}
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    parents = {q[:-1] for q in members if q}
    return Counter((
        convs[0], len(p), members[p[:-1]][0] if p else None, len(convs), sum(len(q) == len(p) + 1 for q in below[p]),
        sum(q not in parents for q in below[p]), sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q),
        hashlib.sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest()) for p, convs in members.items())


@pytest.mark.parametrize("chunk_bytes", [1, 200, 1_000_000])
def test_trie_equals_brute_force(spark, chunk_bytes):
    random.seed(chunk_bytes)
    # Made-up turns from a small stock, so that conversations share beginnings, contain each other and repeat.
    conversations = {c: [(random.choice("ua"), random.choice(["", "é", "yes"])) for _ in range(random.choice([0, 1, 2, 3, 6]))]
                     for c in range(-5, 120)}
    rows = [(c, t, role or None, text or None, "mine") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = build_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids, chunk_bytes).collect()
    assert Counter(map(tuple, got)) == brute_trie(conversations)


def test_trie_of_odd_rows(spark):
    # Made-up turns: a null turn comes first, repeated rows are turns of their own, rows without a conversation are left out.
    rows = [(1, 5, "u", "b", None), (1, None, "u", "a", None), (2, 0, "u", "a", None), (2, 0, "u", "a", None), (None, 0, "u", "z", None)]
    got = build_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert Counter(map(tuple, got)) == brute_trie({1: [("u", "a"), ("u", "b")], 2: [("u", "a"), ("u", "a")]})
    assert build_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_trie_of_one_long_conversation(spark):
    turns = spark.range(50_000).selectExpr("7L AS conv_id", "id AS turn", "'u' AS role", "'x' AS text")
    row = build_trie(turns).agg(F.max("depth"), F.sum("n_leaves"), F.sum("saved_tokens")).first()
    assert tuple(row) == (50_000, 50_001, 0)


@settings(max_examples=60, deadline=None)
@given(st.sets(st.lists(st.integers(0, 255), max_size=4).map(tuple), min_size=1, max_size=120))
def test_radix_tree_holds_what_was_inserted(keys):
    root = Node(b"")
    for key in keys:
        insert(root, b"".join(bytes(19) + bytes((k,)) for k in key), key)
    prefixes = {key[:d] for key in keys for d in range(len(key) + 1)}
    found = list(turn_nodes(root))
    assert len(found) == len(prefixes) and {end for *_, end in found if end is not None} == keys
    assert all(parent < i for i, (parent, *_) in enumerate(found))


# Hard negatives ----------------------------------------------------------------------------------

def brute_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    out = set()
    for k in (k for k, name in enumerate(ids) if name in anchors):
        scores = x @ x[k]
        order = np.lexsort((ids, -scores))
        for p in [m for m in order if labels[m] == labels[k] and m != k][:5]:
            hits = [m for m in order if labels[m] != labels[k] and 30 * scores[p] <= 100 * scores[m] <= 90 * scores[p]][:10]
            out |= {(int(ids[k]), int(ids[p]), r, int(ids[m]), int(scores[p]), int(scores[m])) for r, m in enumerate(hits, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] + random.normal(size=8)).tolist(), int(random.integers(3))) for i in range(400)]
    rows[7] = (7, rows[3][1], rows[3][2])  # a tie
    odd = [(None, rows[0][1], 1), (900, None, 1), (901, rows[0][1], None), (902, [*rows[0][1][:7], None], 1), (903, [float("nan")] * 8, 1), rows[5]]
    vectors = spark.createDataFrame([(*r, 0) for r in [*rows, *odd]], "vec_id long, embedding array<double>, label int, rank int")
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert set(map(tuple, got.collect())) == brute_negatives(rows, set(range(0, 400, 10)))
    assert got.count() == got.distinct().count() > 100
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_hard_negatives_of_odd_vectors(spark):
    rows = [(1, [1e30, 1.0], 1), (2, [1e30], 1), (3, [0.5], 2), (4, [], 2)]
    got = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.lit(True))
    # An empty vector scores 0 with all, and 0 lies within the window of 0.
    assert set(map(tuple, got.where("anchor_id = 4").collect())) == {(4, 3, 1, 1, 0, 0), (4, 3, 2, 2, 0, 0)}


def test_bounds_hold_in_a_tree():
    random = np.random.default_rng(5)
    x = np.floor(random.normal(size=(300, 6)) * 100)
    order, parent, gap = spanning_tree(x[:60])
    assert sorted(order) == list(range(60)) and (parent[1:] < np.arange(1, 60)).all()
    anchors = x[:60][order]
    found = search_tree(anchors, parent, gap, [[(100.0, 5000.0)]] * 60, lambda i, part: np.ones(len(x), bool)[part], np.arange(300), x, 7)
    for anchor, [(ids, scores)] in zip(anchors, found, strict=True):
        exact = x @ anchor
        inside = np.flatnonzero((exact >= 100) & (exact <= 5000))
        assert ids.tolist() == inside[np.lexsort((inside, -exact[inside]))][:7].tolist() and (exact[ids] == scores).all()


# Packing --------------------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def plain():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.none() | st.text(alphabet="ab ,.'sé \n\t  　漢1\x1c\x85", max_size=25), max_size=5))
def test_texts_in_parts_have_the_same_ids(ranks, plain, texts):
    ids, ends = encode_texts(tokenizer(ranks), pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("text", [" " * 300_000 + "a", "a" + "\n" * 300_000 + "b", "  " * 20_000, "x" * 2_000_000, "a b\n" * 500_000])
def test_long_texts_have_the_same_ids(ranks, plain, text):
    assert encode_text(tokenizer(ranks), text) == plain.encode(text, add_special_tokens=False).ids
    assert encode_texts(tokenizer(ranks), pa.array([text]))[0].tolist() == encode_text(tokenizer(ranks), text)


def test_long_blanks_in_chats_and_counts(ranks):
    text = " " * 1_000_000 + "a"
    ids, _, ends = ChatTemplate(ranks).encode(["user"], [text])
    assert ChatTemplate(ranks).read_turn(ids.tolist(), [False] * len(ids))[:2] == ("user", text) and ends[-1] == len(ids)
    assert CountedText(text, TokenCounter(ranks)).n_tokens == len(encode_text(tokenizer(ranks), text))


def test_mix_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "some words", "s", i, "mine") for i in range(9)], "doc_id long, text string, source string, prefix long, repeats string")
    assert mix_sources(docs).select("prefix", "repeats").distinct().count() == 9


def check_layout(rows, length: int) -> int:
    """Sequences are gapless and short enough; returns their number."""
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in by_sequence.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= length
    return len(by_sequence)


def test_documents_come_back_from_their_sequences(spark, ranks, plain):
    random.seed(1)
    texts = [None, "", "one", "word " * 3000, *(" ".join(random.choices(["some", "made", "up", "words"], k=random.randrange(900))) for _ in range(200))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (2, "one", 0)], "doc_id long, text string, length int")
    rows = pack_documents(docs.repartition(7), ranks).collect()
    fewest = -(-sum(r.length for r in rows) // 1024)
    assert check_layout(rows, 1024) <= fewest * 1.1  # each task packs about 30 documents
    assert check_layout(pack_documents(docs.coalesce(1), ranks).collect(), 1024) <= fewest * 1.03
    got = {}
    for row in sorted((r for r in rows if r.doc_id not in (None, 2)), key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(got.setdefault(row.doc_id, []))
        got[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert got == {i: [*plain.encode(t or "", add_special_tokens=False).ids, END] for i, t in enumerate(texts) if i != 2}
    assert [r.length for r in sorted((r for r in rows if r.doc_id == 3), key=lambda r: r.piece)][1:] == [1024] * ((len(got[3]) - 1) // 1024)
    assert sum(r.doc_id == 2 for r in rows) == 2 and sum(r.doc_id is None for r in rows) == 1
    assert pack_documents(docs.limit(0), ranks).count() == 0


def test_underfull_sequences_of_many_tasks_are_merged(spark):
    # One short piece per task: 70 tasks take two rounds of merging.
    pieces = spark.range(70, numPartitions=70).selectExpr("id", "cast(10 + id % 3 AS int) AS length")
    rows = pack_pieces(pieces, 100).collect()
    assert len(rows) == 70 and check_layout(rows, 100) == 9
    with pytest.raises(ValueError):
        pack_pieces(pieces.withColumnRenamed("id", "offset"))
