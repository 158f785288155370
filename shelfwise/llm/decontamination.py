"""Benchmark items that documents hold, word for word or paraphrased.

Items and documents are compared as passages in a latent space.  A passage is a
TF-IDF vector over the words of the benchmark; the space is found by a randomised
singular value decomposition whose products are computed in parallel.  Passages
near an item are candidates.  A candidate counts if the longest common
subsequence covers most of the item, or less of it and also the item's answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from shelfwise.llm.common import map_batches, saved
from shelfwise.llm.words import pieces, raw_bytes, word_hashes

#: Words of the passages into which documents are cut, at every half of their length.
PASSAGES = (16, 32, 64)
#: Dimensions of the latent space, the number of documents as which all of them weigh in its fit, and the tasks that share it.
RANK, BALANCE, FIT_TASKS = 128, 5000, 16
#: Items that are compared in one pass over the documents.
BLOCK = 5000
#: A candidate's cosine to an item, and its weight against the item's.
NEAR, HEAVY = 0.5, 0.3
#: Words in more than this share of the documents, and a few more, say little about an item, unless it has too few others.
COMMON, FEW, LEAST_WORDS = 0.005, 20, 6
#: Shares of an item in common order: a copy; a paraphrase, which must hold the answer as well.
COPY, PARAPHRASE, ANSWER = 0.8, 0.6, 0.8


@dataclass
class Items:
    """The benchmark's words, numbered from 0, and its items as numbers."""

    hashes: np.ndarray  # sorted
    ids: pa.Array
    words: list[np.ndarray]
    answers: list[np.ndarray]

    def __post_init__(self) -> None:
        self.flags = np.zeros(1 << 20, bool)
        self.flags[(self.hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1 for words that no item has."""
        found = np.full(len(hashes), -1, np.int32)
        maybe = np.flatnonzero(self.flags[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        same = self.hashes[place] == hashes[maybe]
        found[maybe[same]] = place[same]
        return found


def read_items(benchmark: DataFrame) -> Items | None:
    """The items of one block, which is small; those without words are left out.

    An item's answer is its ``answer`` column, or its last five words if it has none.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answer.alias("answer")).collect()
    words, starts = word_hashes(*raw_bytes(pa.array([row["text"] for row in rows], pa.string())))
    said, said_starts = word_hashes(*raw_bytes(pa.array([row["answer"] for row in rows], pa.string())))
    full = [i for i in range(len(rows)) if starts[i] < starts[i + 1]]
    if not full:
        return None
    items = Items(np.unique(np.concatenate([words, said])), pa.array([rows[i]["item_id"] for i in full], to_arrow_type(benchmark.schema["item_id"].dataType)), [], [])
    for i in full:
        own, last = items.numbers(words[starts[i] : starts[i + 1]]), items.numbers(said[said_starts[i] : said_starts[i + 1]])
        items.words.append(own)
        items.answers.append(last if len(last) else own[-5:])
    return items


def document_frequencies(docs: DataFrame, items: Broadcast) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each word of the benchmark."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = items.value
        data, offsets = raw_bytes(batch.column("text"))
        total = np.zeros(len(known.hashes) + 1, np.int64)
        for first, end in pieces(offsets):
            bounds = offsets[first : end + 1]
            words, starts = word_hashes(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            numbers = known.numbers(words).astype(np.int64)
            own = np.repeat(np.arange(end - first), np.diff(starts)) * len(total) + numbers
            total += np.bincount(np.unique(own[numbers >= 0]) % len(total), minlength=len(total))
        total[-1] = batch.num_rows
        held = np.flatnonzero(total)
        return pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["word", "n"])

    found = np.zeros(len(items.value.hashes) + 1, np.int64)
    for row in map_batches(docs.select("text"), work, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        found[row["word"]] = row["n"]
    return int(found[-1]), found[:-1]


def weighed_words(docs: DataFrame, items: Broadcast, weights: np.ndarray) -> DataFrame:
    """The numbers of the words with a weight in each passage of each document, without passages that have none."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, lengths = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        data, offsets = raw_bytes(batch.column("text"))
        for first, end in pieces(offsets):
            bounds = offsets[first : end + 1]
            words, starts = word_hashes(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            numbers = items.value.numbers(words)
            at = np.flatnonzero((numbers >= 0) & (sent.value[numbers] > 0))
            if len(at):
                text = np.searchsorted(starts, at, "right") - 1
                place = (at - starts[text]) // PASSAGES[-1]
                begins = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(place) != 0)))
                found.append(numbers[at])
                lengths.append(np.diff(np.append(begins, len(at))))
        ends = np.cumsum(np.concatenate(lengths)).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))], names=["words"])

    return map_batches(docs.select("text"), work, "words array<int>")


def add_products(total: np.ndarray, numbers: np.ndarray, starts: np.ndarray, basis: np.ndarray) -> None:
    """Adds to ``total`` each word's sum of the passages that hold it, a passage being the sum of its words in ``basis``."""
    for first, end in pieces(starts, 1 << 13):
        own = numbers[starts[first] : starts[end]]
        if len(own):
            rows = np.repeat(np.arange(end - first), np.diff(starts[first : end + 1]))
            begins = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            passages = np.add.reduceat(basis[own], begins)
            order = np.argsort(own, kind="stable")
            holders = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(own))))[order]
            own = own[order]
            begins = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            total[own[begins]] += np.add.reduceat(passages[holders], begins)


def latent_space(docs: DataFrame, n_docs: int, items: Broadcast, weights: np.ndarray) -> np.ndarray:
    """An orthonormal basis (word, dimension) of the main directions of TF-IDF passages.

    Random directions are multiplied by the passages of the items and back, which
    turns them towards the items, and then by those of all items and all documents,
    each task returning its part of the product.  Many documents weigh together as
    much as ``BALANCE`` of them, so that the items keep their share.
    """
    size, scale = len(weights), weights[:, None]
    own = items.value.words
    numbers, starts = np.concatenate(own), np.append(0, np.cumsum([len(words) for words in own]))
    basis = np.random.default_rng(5).standard_normal((size, min(RANK, size))).astype(np.float32)
    total = np.zeros(basis.shape)
    add_products(total, numbers, starts, basis * scale)
    basis = np.linalg.qr(total * scale)[0].astype(np.float32) * scale
    sent = docs.sparkSession.sparkContext.broadcast(basis)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros(sent.value.shape)
        for batch in batches:
            words = batch.column("words")
            ends = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))
            add_products(part, words.flatten().to_numpy(), np.append(0, ends), sent.value)
        yield pa.RecordBatch.from_arrays([pa.array([part.astype(np.float32).tobytes()], pa.binary())], names=["part"])

    passages = weighed_words(docs, items, weights).repartition(FIT_TASKS)
    total = np.zeros(basis.shape)
    # The parts are written by all tasks at once and then read one after the other.
    for row in saved(passages.mapInArrow(work, "part binary"), "products").toLocalIterator():
        total += np.frombuffer(row["part"], np.float32).reshape(total.shape)
    total *= min(1.0, BALANCE / max(1, n_docs))
    add_products(total, numbers, starts, basis)
    return np.linalg.qr(total * scale)[0].astype(np.float32)


def common_share(item: np.ndarray, words: np.ndarray) -> float:
    """The part of ``item`` that stands in ``words`` in the same order: the longest common subsequence."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    free = every = (1 << len(item)) - 1
    for word in words.tolist():
        taken = free & masks.get(word, 0)
        free = (free + taken | free - taken) & every
    return 1 - free.bit_count() / len(item)


def word_weights(n_docs: int, held: np.ndarray, items: Items) -> np.ndarray:
    """The inverse document frequency of each word of the benchmark, 0 for common words."""
    weights = np.log((n_docs + 1) / (held + 0.5)).clip(1e-3).astype(np.float32)
    common = held > COMMON * n_docs + FEW
    for words in items.words:
        if (~common[words]).sum() < LEAST_WORDS:
            common[words] = False
    return np.where(common, np.float32(0), weights)


def item_passages(items: Items, weights: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each passage of the items: the item, its latent vector and its squared weight.

    The vectors are scaled so that the product with a passage is the cosine times
    the passage's weight, as if the latent space had kept all of the item.
    """
    of, vectors, heavy = [], [], []
    for i, words in enumerate(items.words):
        for start in range(0, max(1, len(words) - PASSAGES[-1] // 2), PASSAGES[-1]):
            own = words[start : start + PASSAGES[-1]]
            vector, weight = weights[own] @ basis[own], float((weights[own] ** 2).sum())
            of.append(i)
            vectors.append(vector * math.sqrt(weight) / max(1e-9, float(vector @ vector)))
            heavy.append(weight)
    return np.array(of), np.array(vectors, np.float32), np.array(heavy)


def candidates(numbers: np.ndarray, starts: np.ndarray, weights: np.ndarray, basis: np.ndarray, targets: tuple) -> set[tuple[int, int, int]]:
    """The text, item and first word of every passage near an item, for the texts that begin at ``starts``.

    Passages are sums of small steps of words, so each word is looked up once.
    """
    of, vectors, heavy = targets
    step = PASSAGES[0] // 2
    steps = np.append(0, np.cumsum(-(-np.diff(starts) // step)))  # before each text
    text = np.repeat(np.arange(len(starts) - 1), np.diff(steps))
    known = np.flatnonzero((numbers >= 0) & (weights[numbers] > 0))
    owner = np.searchsorted(starts, known, "right") - 1
    at = steps[owner] + (known - starts[owner]) // step
    own = np.bincount(at, weights[numbers[known]].astype(np.float64) ** 2, len(text))
    sums, found, passages = np.append(0, np.cumsum(own)), set(), []
    needed = np.zeros(len(text) + 1, np.int64)
    for length in PASSAGES:
        width = length // step
        begin = np.flatnonzero((np.arange(len(text)) - steps[text]) % (width // 2) == 0)
        end = np.minimum(begin + width, steps[text[begin] + 1])
        mass = sums[end] - sums[begin]
        heavy_enough = mass >= max(1e-9, HEAVY * heavy.min())
        begin, end, mass = begin[heavy_enough], end[heavy_enough], mass[heavy_enough]
        passages.append((width, begin, end, mass))
        np.add.at(needed, begin, 1)
        np.add.at(needed, end, -1)
    # Only words of passages that are heavy enough are looked up in the latent space.
    used = np.cumsum(needed)[at] > 0
    known, at = known[used], at[used]
    latent = np.zeros((len(text), basis.shape[1]), np.float32)
    if len(known):
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        latent[at[first]] = np.add.reduceat(basis[numbers[known]] * weights[numbers[known], None], first)
    for width, begin, end, mass in passages:
        passage = np.zeros((len(begin), basis.shape[1]), np.float32)
        for k in range(width):
            inside = begin + k < end
            passage[inside] += latent[begin[inside] + k]
        row, near = np.nonzero(passage @ vectors.T >= NEAR * np.sqrt(mass)[:, None])
        fits = mass[row] >= HEAVY * heavy[near]
        row, near = row[fits], near[fits]
        found.update(zip(text[begin[row]].tolist(), of[near].tolist(), ((begin[row] - steps[text[begin[row]]]) * step).tolist(), strict=True))
    return found


def leaks_of(numbers: np.ndarray, starts: np.ndarray, items: Items, weights: np.ndarray, basis: np.ndarray, targets: tuple) -> list[tuple[int, int, float]]:
    """The texts that hold an item, the item, and the share of it in common."""
    best: dict[tuple[int, int], float] = {}
    present = np.zeros(len(weights), bool)  # the benchmark's words around the candidate at hand
    for text, item, place in sorted(candidates(numbers, starts, weights, basis, targets)):
        if best.get((text, item), 0.0) >= COPY:
            continue
        words, own = items.words[item], numbers[starts[text] : starts[text + 1]]
        around = own[max(0, place - len(words)) : place + PASSAGES[-1] + len(words)]
        around = around[around >= 0]
        present[around] = True
        shared = np.count_nonzero(present[words])
        present[around] = False
        if shared < PARAPHRASE * len(words):
            continue
        share = common_share(words, around)
        if share >= COPY or (share >= PARAPHRASE and common_share(items.answers[item], around) >= ANSWER):
            best[text, item] = max(share, best.get((text, item), 0.0))
    return [(text, item, share) for (text, item), share in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` and item that it holds: ``doc_id``, ``item_id`` and ``share``.

    ``share`` is the part of the item's words that the document has in the same
    order.  Words are compared with a-z for A-Z.  Texts and items that are NULL or
    without words match nothing.  The benchmark is compared in blocks of about
    ``BLOCK`` items, each against all documents.
    """
    spark = docs.sparkSession
    schema = T.StructType([docs.schema["doc_id"], benchmark.schema["item_id"], T.StructField("share", T.DoubleType())])
    blocks = math.ceil(benchmark.count() / BLOCK)
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        items = read_items(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block))
        if items:
            result = result.unionByName(_leaks_in_block(docs, items, schema))
    return result


def _leaks_in_block(docs: DataFrame, items: Items, schema: T.StructType) -> DataFrame:
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(items)
    n_docs, held = document_frequencies(docs, sent)
    weights = word_weights(n_docs, held, items)
    basis = latent_space(docs, n_docs, sent, weights)
    space = context.broadcast((weights, basis, item_passages(items, weights, basis)))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, found, shares = [], [], []
        data, offsets = raw_bytes(batch.column("text"))
        for first, end in pieces(offsets):
            bounds = offsets[first : end + 1]
            words, starts = word_hashes(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            for text, item, share in leaks_of(sent.value.numbers(words), starts, sent.value, *space.value):
                rows.append(first + text)
                found.append(item)
                shares.append(share)
        columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), sent.value.ids.take(pa.array(found, pa.int64())), pa.array(shares, pa.float64())]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    return map_batches(docs.select("doc_id", "text"), work, schema)
