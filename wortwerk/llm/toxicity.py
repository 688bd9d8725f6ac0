"""Toxicity scores from two Kneser-Ney letter models, one of toxic and one of ordinary documents.

A word's likelihood is built up byte by byte, each byte given up to ``ORDER - 1`` bytes before it. One
Kneser-Ney model over all documents supplies the shared probabilities; each class departs from it only as far as its
own counts go, so an expression that is rare in either class says little. Letters instead of whole words
catch an abusive stem in any of its forms. No context crosses a word, so each distinct word is scored once. Spark
counts the words and the byte sequences, so the models grow with the documents and no machine holds them whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortwerk.llm.labels import fit_logistic, held_out, labelled_sample
from wortwerk.llm.tables import small, stored
from wortwerk.llm.text_arrays import joined_bytes, letter_codes, small_batches, word_spans

ORDER = 6         # bytes of a sequence, which are packed into one number
SHORT = 3         # bytes of the sequences that are scored in one place; UTF-8 allows less than a million of them
DISCOUNT = 0.9
PRIOR = 100.0     # weight of the shared model against a class's own counts
EVIDENCE = 1.0    # log-likelihood ratio from which a word counts
FIT_ROWS = 8_000  # labelled documents of which a quarter fits the scale, at most
BLOCK = 2_000_000  # sequences that are broadcast at a time
MARKS = 22        # leading bits of a word's hash by which words without evidence are passed over
SPACE = 32
#: Documents that hold a word or sequence: all, ordinary and toxic ones, and these two without those that fit the scale.
COUNTS = ["seen", "ordinary", "toxic", "ordinary_apart", "toxic_apart"]


@dataclass
class LetterModels:
    """Counts of the words of ``docs``, the words that speak for toxicity, and the scale."""

    docs: DataFrame
    words: DataFrame     # hash, word and COUNTS
    evidence: DataFrame  # hash, and the evidence beyond EVIDENCE with and without the documents that fit the scale
    scale: np.ndarray    # from the mean evidence of a document to a probability


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the distinct words with a space on each side, their starts, and each text's words as indexes.

    Returns (bytes, starts, hashes, index of every word in reading order, n + 1 offsets of the texts among them).
    """
    raw, offsets = joined_bytes(pc.utf8_lower(texts))
    starts, stops, hashes, bounds = word_spans(raw, offsets, letter_codes())
    unique, first, index = np.unique(hashes, return_index=True, return_inverse=True)
    sizes = stops[first] - starts[first]
    new = np.cumsum(sizes + 2) - sizes - 2
    out = np.full(int((sizes + 2).sum()), SPACE, np.uint8)
    within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[within + np.repeat(new + 1, sizes)] = raw[within + np.repeat(starts[first], sizes)]
    return out, new, unique.view(np.int64), index, bounds


def count_words(docs: DataFrame) -> DataFrame:
    """(hash, word) and COUNTS of the distinct words of (text, label, apart); the label may be null."""
    def words_of(batches):
        for part in small_batches(batches, "text"):
            raw, starts, hashes, index, bounds = distinct_words(part.column("text"))
            rows = max(part.num_rows, 1)
            once = np.unique(index * rows + np.repeat(np.arange(part.num_rows), np.diff(bounds)))
            word, doc = once // rows, once % rows
            label = pc.fill_null(part.column("label"), -1).to_numpy()[doc]
            apart = part.column("apart").to_numpy(zero_copy_only=False)[doc]
            chosen = [label >= -1, label == 0, label == 1, (label == 0) & ~apart, (label == 1) & ~apart]
            ends = np.append(starts, len(raw)).astype(np.int64)
            words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(raw)])
            yield pa.record_batch({"hash": hashes, "word": words.cast(pa.binary())} | {
                name: np.bincount(word[of], minlength=len(starts)).astype(np.int64) for name, of in zip(COUNTS, chosen, strict=True)})

    return (docs.select("text", "label", "apart").mapInArrow(words_of, f"hash long, word binary, {' long, '.join(COUNTS)} long")
            .groupBy("hash", "word").agg(*(F.sum(c).alias(c) for c in COUNTS)))


def sequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte after a word's first: the word's index, and the last ``ORDER`` bytes up to it as one number.

    Bytes before the word's start are 0.
    """
    raw, offsets = joined_bytes(words)
    word = np.repeat(np.arange(len(words)), np.diff(offsets))
    place = np.arange(len(raw)) - offsets[:-1][word]
    out = raw.astype(np.uint64)
    for k in range(1, ORDER):
        out[k:] |= np.where(place[k:] >= k, raw[:-k].astype(np.uint64) << np.uint64(8 * k), np.uint64(0))
    return word[place > 0], out[place > 0]


def _last(found: np.ndarray, n: int) -> np.ndarray:
    return found & np.uint64(2 ** (8 * n) - 1)


def interpolate(found: np.ndarray, counts: np.ndarray, highest: np.ndarray, orders: range, shared: np.ndarray,
                ratio: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry the shared probability of each sequence's last byte, and its log-ratios between the classes, through ``orders``.

    ``found`` are distinct sequences with their COUNTS, ``highest`` what the last order counts. Lower orders count the
    different bytes before a sequence, or its documents where it starts a word and nothing can precede it.
    """
    known = found[counts[:, 0] > 0]
    for n in orders:
        rows = np.flatnonzero(found & np.uint64(255 << (8 * (n - 1))))
        unique, index = np.unique(_last(found[rows], n), return_inverse=True)
        own = np.stack([np.bincount(index, c, len(unique)) for c in counts[rows].T], 1)
        if n == orders[-1]:
            weight = np.bincount(index, highest[rows], len(unique))
        else:
            longer = np.unique(_last(known, n + 1))
            longer = longer[longer >> np.uint64(8 * n) > 0]
            weight = np.bincount(np.searchsorted(unique, _last(longer, n)), minlength=len(unique))
            weight = np.where(unique >> np.uint64(8 * (n - 1)) == SPACE, own[:, 0], weight) if n > 1 else weight
        _, context = np.unique(unique >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(context, weight)[context][index], np.bincount(context, weight > 0)[context][index]
        of = np.stack([np.bincount(context, c)[context] for c in own.T], 1)[index]
        own, weight = own[index], weight[index]
        shared[rows] = np.where(total > 0, (np.maximum(weight - DISCOUNT, 0) + DISCOUNT * kinds * shared[rows]) / np.maximum(total, 1), shared[rows])
        for k in (0, 1):
            ordinary, toxic = ((own[:, c] + PRIOR * shared[rows]) / (of[:, c] + PRIOR) for c in (2 * k + 1, 2 * k + 2))
            ratio[rows, k] = np.where(of[:, 2 * k + 1] + of[:, 2 * k + 2] > 0, np.log(toxic / ordinary), ratio[rows, k])
    return shared, ratio


def word_evidence(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """(hash, evidence, apart) of the words whose log-likelihood as toxic exceeds that as ordinary by ``EVIDENCE``.

    ``block`` bounds the sequences that are broadcast at a time; it doesn't change the result.
    """
    def counted(batches):
        for batch in batches:
            word, found = sequences(batch.column("word"))
            unique, index = np.unique(found, return_inverse=True)
            yield pa.record_batch({"found": unique.view(np.int64)} | {
                c: np.bincount(index, batch.column(c).to_numpy()[word], len(unique)).astype(np.int64) for c in COUNTS})

    sums = [F.sum(c).alias(c) for c in COUNTS]
    found = stored(words.mapInArrow(counted, f"found long, {' long, '.join(COUNTS)} long").groupBy("found").agg(*sums), "letter-sequences")

    def last(n: int):
        return F.col("found").bitwiseAND(F.lit(2 ** (8 * n) - 1))

    before = F.sum(((F.col("found") >= 2 ** (8 * SHORT)) & (F.col("seen") > 0)).cast("long")).alias("before")
    short = (found.groupBy(last(SHORT + 1).alias("found")).agg(*sums).groupBy(last(SHORT).alias("found")).agg(*sums, before)
             .toArrow().combine_chunks().sort_by("found"))
    keys = short.column("found").to_numpy().view(np.uint64)
    counts = np.stack([short.column(c).to_numpy() for c in COUNTS], 1).astype(np.float64)
    highest = np.where(keys >> np.uint64(8 * (SHORT - 1)) == SPACE, counts[:, 0], short.column("before").to_numpy())
    start = interpolate(keys, counts, highest, range(1, SHORT + 1), np.full(len(keys), 1 / 256), np.zeros((len(keys), 2)))
    shared = words.sparkSession.sparkContext.broadcast((keys, *start))

    def scored(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            keys, probability, ratio = shared.value
            own = table.column("found").to_numpy().view(np.uint64)
            counts = np.stack([table.column(c).to_numpy() for c in COUNTS], 1).astype(np.float64)
            at = np.searchsorted(keys, _last(own, SHORT))
            _, ratio = interpolate(own, counts, counts[:, 0], range(SHORT + 1, ORDER + 1), probability[at], ratio[at])
            yield pa.record_batch({"found": own.view(np.int64), "evidence": ratio[:, 0], "apart": ratio[:, 1]})

    # Sequences that share a context, or the end of one, meet in one partition.
    context = F.shiftright("found", 8).bitwiseAND(F.lit(2 ** (8 * SHORT) - 1))
    odds = found.repartition(context).mapInArrow(scored, "found long, evidence double, apart double")

    def spelt(batches):
        for batch in batches:
            word, own = sequences(batch.column("word"))
            yield pa.record_batch({"hash": batch.column("hash").to_numpy()[word], "found": own.view(np.int64)})

    # Each block of sequences goes to the words, so a word's letters are summed where it lies and never move.
    odds = stored(odds, "sequence-evidence")
    blocks = -(-odds.count() // block) or 1
    letters = words.select("hash", "word").mapInArrow(spelt, "hash long, found long")
    sums = [F.sum(c).alias(c) for c in ("evidence", "apart")]
    parts = [letters.join(F.broadcast(odds.where(F.pmod(F.xxhash64("found"), F.lit(blocks)) == k)), "found").groupBy("hash").agg(*sums)
             for k in range(blocks)]
    beyond = [F.greatest(F.sum(c) - EVIDENCE, F.lit(0.0)).alias(c) for c in ("evidence", "apart")]
    return stored(reduce(DataFrame.union, parts).groupBy("hash").agg(*beyond).where("evidence > 0 OR apart > 0"), "word-evidence")


def mean_evidence(docs: DataFrame, evidence: DataFrame, kind: str, *columns: str) -> DataFrame:
    """The given columns and ``mean``, per row the mean over its words of their evidence; 0 without words."""
    marks = np.zeros(1 << MARKS, bool)
    marks[evidence.select(F.shiftrightunsigned("hash", 64 - MARKS).alias("mark")).distinct().toArrow().column("mark").to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def marked(batches):
        for part in small_batches(batches, "text"):
            _, _, hashes, index, bounds = distinct_words(part.column("text"))
            hit = shared.value[hashes.view(np.uint64) >> np.uint64(64 - MARKS)][index]
            ends = np.concatenate(([0], np.cumsum(hit)))[bounds].astype(np.int32)
            yield pa.record_batch({"row": part.column("row")} | {c: part.column(c) for c in columns} | {
                "n": np.diff(bounds), "hashes": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[index[hit]]))})

    types = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in columns)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "text", *columns)
                  .mapInArrow(marked, f"row long, {types}n long, hashes array<long>"), "marked-words")
    sums = (rows.select("row", F.explode("hashes").alias("hash")).join(small(evidence.select("hash", kind)), "hash")
            .groupBy("row").agg(F.sum(kind).alias("sum")))
    return rows.join(sums, "row", "left").select(*columns, (F.coalesce("sum", F.lit(0.0)) / F.greatest("n", F.lit(1))).alias("mean"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", fit_rows: int = FIT_ROWS) -> LetterModels:
    """Fit the shared model on all documents, the classes on all labels that are not held out, and the scale on a sample.

    The scale is fitted on a quarter of a bounded labelled sample, with evidence from the other labelled documents
    alone; one number per document of it reaches the driver. Without any labelled document every score is one half.
    """
    sample = stored(labelled_sample(docs, labels, label, fit_rows).where("part = 3"), "scale-sample")
    classes = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
               .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
               .join(F.broadcast(sample.select("doc_id", F.lit(True).alias("apart")).distinct()), "doc_id", "left"))
    classed = docs.select("doc_id", "text").join(small(stored(classes, "document-classes")), "doc_id", "left")
    words = stored(count_words(classed.withColumn("apart", F.coalesce("apart", F.lit(False)))), "word-counts")
    evidence = word_evidence(words)
    rest = mean_evidence(sample, evidence, "apart", "label").toArrow()
    scale = fit_logistic(np.log(rest.column("mean").to_numpy() + 1e-3)[:, None], rest.column("label").to_numpy())
    return LetterModels(docs, words, evidence, scale)


def score_toxicity(docs: DataFrame, models: LetterModels) -> DataFrame:
    """(doc_id, score) for every row: the probability of the toxic label; null and empty texts get the lowest.

    Repeated rows get equal scores, null ids stay, and other columns are neither read nor returned. Words that the
    models have not counted are scored by the sequences that they share with others.
    """
    evidence = models.evidence
    if not docs.sameSemantics(models.docs):
        new = count_words(docs.select("text", F.lit(None).cast("int").alias("label"), F.lit(False).alias("apart")))
        new = new.select("hash", "word", *(F.lit(0).cast("long").alias(c) for c in COUNTS)).join(models.words, "hash", "left_anti")
        evidence = word_evidence(stored(models.words.unionByName(new), "all-words"))
    slope, constant = map(float, models.scale)
    power = F.log(F.col("mean") + 1e-3) * slope + constant
    return mean_evidence(docs, evidence, "evidence", "doc_id").select(
        "doc_id", (1 / (1 + F.exp(-F.greatest(F.least(power, F.lit(30.0)), F.lit(-30.0))))).alias("score"))
