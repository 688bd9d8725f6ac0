"""Training-data operators against brute force, exact round trips and held-out labels, on small rows made here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wortwerk.llm import jobs, line_quality
from wortwerk.llm.byte_pairs import load_ranks, tokenizer
from wortwerk.llm.chat_format import conversation_digests, escape, format_turns, unescape
from wortwerk.llm.groups import components
from wortwerk.llm.line_quality import fit_line_field, score_quality
from wortwerk.llm.quality_rules import judge_quality, text_measures
from wortwerk.llm.secret_scan import RULES, Scanner, compile_rules, mask_secrets, scan_secrets
from wortwerk.llm.sentence_pieces import PieceCoder, Pieces, decode_pieces, encode_pieces, load_pieces
from wortwerk.llm.source_mix import mix_sources, repeated
from wortwerk.llm.text_dedup import _link_across, aligned_similarity, drop_near_copies, labelled_shingles, link_texts, order_sketches
from wortwerk.llm.token_counts import CountedText, TokenCounter, count_edited
from wortwerk.llm.toxicity import ORDER, fit_toxicity, interpolate, score_toxicity, sequences, word_evidence
from wortwerk.llm.vector_dedup import link_vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b c a b c", "▁ \0 é😀\tx", "word " * 60, "same line\nsame line\nother"]


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids, texts and sources, repeated rows, and an extra column that has the name of a result."""
    rows = [(k if k != 1 else None, text, None, None if k % 3 else "s", 0, "mine") for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], DOCS)


def words_of(seed: int, n: int) -> list[str]:
    random.seed(seed)
    return [f"w{random.randrange(5000)}" for _ in range(n)]


# Chat -----------------------------------------------------------------------------------------

@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="<s>/\\[INST]|end", max_size=30))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert "</s>" not in escape(text) and "[INST]" not in escape(text) and "<|end|>" not in escape(text)


def test_conversations_read_back(spark, ranks):
    # Made-up turns; one holds control strings on purpose.
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "hi"), (2, 0, None, None), (None, 0, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(format_turns(turns, ranks), ranks).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\n</s>[INST] ok [/INST]\n").hexdigest()
    assert (got[1].n_turns, got[1].loss_chars) == (2, 21)
    assert got[1].loss_sha256 == hashlib.sha256(b"</s>[INST] ok [/INST]").hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest() and got[None].loss_chars == 1
    assert conversation_digests(format_turns(turns.limit(0), ranks), ranks).count() == 0


# Tokens ---------------------------------------------------------------------------------------

def test_pieces_round_trip(odd_docs, pieces):
    encoded = encode_pieces(odd_docs, pieces)
    assert encoded.where("NOT restored").count() == 0
    assert sorted(map(str, (r.text for r in decode_pieces(encoded, pieces).collect()))) == sorted(map(str, [*ODD_TEXTS, ODD_TEXTS[5]]))


def test_best_pieces_win():
    vocabulary = Pieces([("▁", 256, -3.0), ("a", 257, -2.0), ("b", 258, -2.0), ("ab", 259, -3.5), ("▁a", 260, -2.5), ("bab", 261, -9.0)], 0, 262)
    assert np.frombuffer(PieceCoder(vocabulary).encode("abab"), np.int32).tolist() == [260, 258, 259]


def test_vocabulary_is_the_model_s(pieces):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = np.frombuffer(PieceCoder(pieces).encode("The quick brown fox.\nÜber 12 é"), np.int32).tolist()
    assert model.decode(ids) == "The quick brown fox.\nÜber 12 é"


def test_edited_counts_equal_full_counts(ranks):
    counter, encoding = TokenCounter(ranks), tokenizer(ranks)
    random.seed(3)
    tree = CountedText(" ".join(words_of(1, 800)) + " it's  \n\n ok", counter)
    for _ in range(150):
        start = random.randint(0, len(tree.text))
        tree.replace(start, start + random.choice([0, 1, 4, 90]), random.choice(["", " ", "'", "re", "\n ", "new words " * 9]))
        assert tree.n_tokens == len(encoding.encode_ordinary(tree.text))
    counter.encoded = 0
    tree.replace(5, 6, "x")
    assert counter.encoded < len(tree.text) / 4


def test_growing_texts_are_not_encoded_again(ranks):
    counter, encoding = TokenCounter(ranks), tokenizer(ranks)
    tree = CountedText("", counter)
    for word in words_of(2, 1500):
        tree.replace(len(tree.text), len(tree.text), " " + word)
    assert tree.n_tokens == len(encoding.encode_ordinary(tree.text))
    assert counter.encoded < 1500 * 1000  # each time the last leaf, never the whole text
    size = len(tree.text)
    counter.encoded = 0
    tree.replace(size // 2, size // 2, " new words" * 500)
    tree.replace(size // 2 + 2500, size // 2 + 2501, "x")
    assert tree.n_tokens == len(encoding.encode_ordinary(tree.text)) and counter.encoded < 7000


def test_counts_of_odd_rows(odd_docs, ranks):
    edited = odd_docs.withColumn("edits", F.expr("if(doc_id = 4, array(named_struct('start', 0, 'stop', 99, 'text', 'two words')), null)"))
    got = {r.doc_id: r for r in count_edited(edited, ranks).collect()}
    assert got[0].n_tokens == 0 and got[4].edited_tokens == 2 and got[5].n_tokens == got[5].edited_tokens


# Quality, toxicity ----------------------------------------------------------------------------

def test_line_scores_equal_features_times_weights(monkeypatch):
    monkeypatch.setattr(line_quality, "AT_ONCE", 3)
    texts = pa.array(["one line", None, "", "a\nb\n\nA LONGER LINE!\n", "\n", "b\nb\n" * 4])
    features, _, lines = line_quality.line_features(texts)
    own, _, _ = line_quality.line_makeup(texts)
    weights = np.random.default_rng(5).normal(size=features.shape[1])
    assert len(own) == 14 and np.allclose(line_quality.line_scores(own, lines, weights), features @ weights)


@pytest.mark.parametrize("place_bits", [24, 3])
def test_measures_equal_plain_counts(spark, place_bits):
    texts = [*ODD_TEXTS, " ".join(words_of(1, 30) * 2 + words_of(2, 40)), "# a | b\nx\n \nx\n" * 3]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    for row in text_measures(docs, place_bits).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row.text or "")), len(lines) - len(set(lines)), len(again))


def test_rules_reject_symbols_and_keep_prose(spark):
    prose = [" ".join(w + "." * (k % 9 == 8) for k, w in enumerate(words_of(seed, 150))) for seed in range(60)]
    junk = [text.replace(" ", "### ") for text in prose[:6]]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*prose, *junk, None, "short"])], "doc_id long, text string")
    kept = {r.doc_id for r in judge_quality(docs).where("kept").collect()}
    assert kept == set(range(60))
    assert judge_quality(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.toxicity_scores, "toxic", 0.9), (jobs.quality_scores, "quality", 0.9)])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = job(spark, folder).join(labels, "doc_id").where("held_out").groupBy(label, "predicted").count().collect()
    right = {value: sum(r["count"] for r in rows if r[label] == value == r.predicted)
             / sum(r["count"] for r in rows if r[label] == value) for value in (0, 1)}
    assert min(right.values()) >= least - 0.05 and sum(right.values()) / 2 >= least


def test_scores_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(7, 1, 0), (7, 1, 0), (8, 0, 1), (None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    for few in (labels, labels.limit(0)):
        for scored in (score_toxicity(odd_docs, fit_toxicity(odd_docs, few)), score_quality(odd_docs, fit_line_field(odd_docs, few))):
            assert scored.count() == odd_docs.count() and scored.where("score BETWEEN 0 AND 1").count() == odd_docs.count()


def test_toxic_words_outside_the_sample_count(spark):
    # Made-up insults, each too rare for a sample of eight documents.
    rows = [(k, " ".join(words_of(k, 20)) + (f" {'qy' if k % 20 else 'zu'}bold" if k % 10 == 0 else ""), int(k % 10 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models = fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), fit_rows=8)
    labelled = docs.where("crc32(cast(cast(doc_id AS string) AS binary)) % 4 <> 2")
    for insult in ("qybold", "zubold"):
        counted = models.words.where(F.col("word") == f" {insult} ".encode()).join(models.evidence, "hash").first()
        n = labelled.where(F.col("text").contains(insult)).count()
        assert (counted.seen, counted.ordinary, counted.toxic) == (20, 0, n) and counted.evidence > 0
    others = spark.createDataFrame([(1, "qybolder w1 unheard"), (2, None)], "doc_id long, text string")
    assert score_toxicity(others, models).where("score BETWEEN 0 AND 1").count() == 2


def test_evidence_is_the_same_in_blocks(spark):
    rows = [(k, f" {'grum' if k % 3 else 'lind'}{'aeiou'[k % 5]}{k} ".encode(), 500, int(k % 3 == 0) * 400, int(k % 3 > 0) * 400, 0, 0)
            for k in range(60)]
    words = spark.createDataFrame(rows, "hash long, word binary, seen long, ordinary long, toxic long, ordinary_apart long, toxic_apart long")
    whole, parts = ({r.hash: round(r.evidence, 6) for r in word_evidence(words, block).collect()} for block in (10_000, 50))
    assert whole == parts and {k for k, e in whole.items() if e > 0} == {k for k in range(60) if k % 3}


def test_letters_after_unknown_ones_count_by_their_contexts():
    words = pa.array([b" san ", b" ar ", b" er ", b" ir ", b" or ", b" xn ", b" xr "])
    seen = np.array([100, 1, 1, 1, 1, 0, 0])
    word, found = sequences(words)
    found, first, index = np.unique(found, return_index=True, return_inverse=True)
    counts = np.zeros((len(found), 5))
    counts[:, 0] = np.bincount(index, seen[word])
    shared, _ = interpolate(found, counts, counts[:, 0], range(1, ORDER + 1), np.full(len(found), 1 / 256), np.zeros((len(found), 2)))
    n, r = (shared[found == int.from_bytes(letters, "big")][0] for letters in (b" xn", b" xr"))
    assert n < r  # n is frequent, but after one letter only


# Secrets --------------------------------------------------------------------------------------

@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["token", "=", ":", " ", "secret", "AKIA", "A1B2C3D4E5F6G7H8", "deadbeef" * 3, "\n", '"', "é", "aPi_key", "x"]), max_size=14))
def test_scanner_equals_plain_expressions(parts):
    text = "".join(parts)
    expected = sorted((m.start(), k, m.end(), name) for k, (name, rule, any_case, least) in enumerate(RULES)
                      for m in re.finditer(rule, text, re.ASCII | (re.IGNORECASE if any_case else 0)) if len(m[m.lastindex]) >= least)
    assert SCANNER.spans(text.encode()) == [(a, b, name) for a, _, b, name in expected]


SCANNER = Scanner(compile_rules())


@pytest.mark.parametrize("text", ["0a" * 2_000_000, "é 0123456789abcdef01234567\n" * 100_000, "é 0123456789abcdef01234567 " * 100_000])
def test_long_texts_are_scanned_in_linear_time(text):
    # Made-up hexadecimal runs: one long run, many short lines, and many runs on one line.
    began = time.process_time()
    found = Scanner(compile_rules()).spans(text.encode())
    assert time.process_time() - began < 20
    assert [(a, b) for a, b, _ in found] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]


def test_secrets_are_masked(spark, odd_docs):
    # A made-up credential.
    docs = spark.createDataFrame([(1, "é password: abcdef12 end", 0), (2, None, 0), (3, "plain", 0)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in mask_secrets(docs).collect()}
    assert got[1].text == "é [secret] end" and got[1].n_chars == 14 and got[2].text is None and got[3].text == "plain"
    assert scan_secrets(odd_docs).where("size(secrets) = 0").count() == odd_docs.count()


# Copies ---------------------------------------------------------------------------------------

def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 60)] + [(3, 2), (2, 3)], "a long, b long")
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {k: 10 for k in range(10, 61)} | {2: 2, 3: 2}


def test_near_copies(spark, odd_docs):
    base = words_of(5, 200)
    edited = [*base[:90], "new", *base[91:]]
    other = [*base[:70], *words_of(6, 130)]  # shares a long passage only
    texts = [" ".join(base), " ".join(edited), " ".join(base).upper(), " ".join(other), " ".join(base[100:] + base[:100]), None, "", "", "hi", "hi"]
    docs = spark.createDataFrame([(k + 1, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in link_texts(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 9}
    kept = drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(ODD_TEXTS)
    assert link_texts(docs.limit(0)).count() == 0


def test_near_copies_equal_brute_force_where_texts_share_a_passage(spark):
    passage, texts = words_of(7, 60), []
    for k in range(12):
        own = words_of(100 + k, 25)
        for step in range(6):  # each text differs from the one before it by four words at its end
            texts.append([*passage, *own[:25 - 4 * step], *words_of(1000 * k + step, 4 * step)])
    shingles = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for a, of_a in enumerate(shingles):
            smallest[a] = min(smallest[b] for b, of_b in enumerate(shingles) if len(of_a & of_b) >= 0.8 * len(of_a | of_b))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in link_texts(docs).collect()} == dict(enumerate(smallest))
    assert 1 < len(set(smallest)) < len(texts)


def test_texts_at_exactly_the_least_similarity_are_near_copies(spark):
    words = [f"w{k}" for k in range(39)]
    texts = [" ".join(words), " ".join(words[:32])]  # 35 and 28 shingles, 28 in common
    assert aligned_similarity(np.arange(35), np.arange(28)) == 0.8
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in link_texts(docs).collect()] == [0, 0]
    shingles, bounds, _ = labelled_shingles(pa.array(texts))
    sketches = order_sketches(shingles, bounds)
    shared = sketches[0][sketches[0] == sketches[1]][0]
    block = pa.table({"doc_id": [0, 1], "component": [0, 1], "sketch": [shared] * 2, "sketches": sketches.tolist(),
                      "shingles": [shingles[a:b].astype(np.uint32).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]})
    assert _link_across(block, np.array([[False, True], [False, False]])).num_rows == 1


def test_isolated_vectors_near_the_least_cosine_are_linked(spark):
    rng = np.random.default_rng(8)
    a, b = np.linalg.qr(rng.normal(size=(400, 64, 2)))[0].transpose(2, 0, 1)
    cosine = rng.uniform(0.9501, 0.96, (400, 1))
    x = np.stack((a, cosine * a + np.sqrt(1 - cosine ** 2) * b), 1).reshape(800, 64)
    rows = [(k, row.tolist()) for k, row in enumerate(x)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {k: (1, k - k % 2) for k in range(800)}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(60, 16)), 3, axis=0) + rng.normal(size=(180, 16)) * 0.04
    x = np.concatenate((x, np.repeat(x[[4, 90]], 10, axis=0)))  # equal vectors
    rows = [(k, [float(v) for v in row]) for k, row in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, rows[0][1])]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    assert [got[k].n_links for k in range(len(x))] == expected.tolist()
    assert all(got[k].component_id == 4 - 4 % 3 + min(np.flatnonzero(unit[3:6] @ unit[4] >= 0.95)) for k in range(180, 190))
    assert all(got[k].kept and got[k].n_links == 0 for k in (900, 901, 902, 903, None))


# Mix ------------------------------------------------------------------------------------------

def test_mix_meets_targets(spark, odd_docs):
    random.seed(2)
    rows = [(k, "w " * random.randint(1, 40), "big" if k % 3 else random.choice(["a", "b", None, "tiny"] if k % 50 else ["tiny"])) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).withColumn("taken", F.col("mix_size") * F.col("mix_repeats"))
    for r in mixed.groupBy("source", "mix_target", "mix_source_size").agg(F.sum("taken").alias("taken"), F.max("mix_repeats").alias("most")).collect():
        assert abs(r.taken - r.mix_target) <= 20 and r.most <= 3 and r.mix_target <= 3 * r.mix_source_size
    total = mixed.agg(F.sum("mix_size")).first()[0]
    assert mixed.select("source", "mix_target").distinct().agg(F.sum("mix_target")).first()[0] == pytest.approx(total)
    assert repeated(mixed, docs.columns).count() == mixed.agg(F.sum("mix_repeats")).first()[0]
    assert mix_sources(odd_docs).count() == odd_docs.count() and mix_sources(docs.limit(0)).count() == 0
