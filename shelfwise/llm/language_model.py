"""Log-probabilities of texts under a smoothed n-gram model of the corpus itself.

The model is an automaton.  Its states are the n-grams that the training texts hold,
up to one word less than the order.  An arc reads a word and leads to the longest
n-gram that ends there; where a state has no arc for a word, a failure arc leads on to
the state without its first word, at a price.  A text is scored in one pass from left
to right that carries the state and sums the logarithms.

No machine holds the whole automaton.  The corpus is cut into blocks of whole texts.
Each block asks for the corpus-wide counts of its own n-grams, which decide the weights
of all arcs that its texts can take, and then builds this part of the automaton.  The
counts are summed in ranges of the n-grams' hashes, so that no word is too frequent for
one task: a block asks for each n-gram once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.common import saved
from shelfwise.llm.words import STEP, mixed, pieces, raw_bytes, word_hashes

#: Bytes of text in a block, words that are scored with one table of arcs, and n-gram occurrences for each range of hashes.
BLOCK_BYTES, PART_WORDS, RANGE_WORDS = 6 << 20, 1 << 17, 1 << 21
#: N-grams of several words are told apart by 56 bits of their hashes, which takes an eighth less to shuffle.
LOW_BITS = np.uint64(0xFF)
#: Stands for the end of a text.
END = np.uint64(0x9FB21C651E98DF25)


def packed(values: np.ndarray) -> bytes:
    """``values`` compressed, the first bytes of all of them together, then the second ones, and so on."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


@dataclass
class Grams:
    """The distinct n-grams of one length in a block, by hash: where each occurs first, and for each word which one ends there."""

    keys: np.ndarray
    first: np.ndarray
    at: np.ndarray


@dataclass
class Block:
    """Texts as numbers of words; ``ends`` has the place after each text's end mark."""

    words: np.ndarray
    codes: np.ndarray
    ends: np.ndarray

    @staticmethod
    def of(row: dict) -> Block:
        return Block(unpacked(row["words"], np.uint64), unpacked(row["codes"], np.int32), unpacked(row["ends"], np.int64))

    def grams(self, order: int) -> list[Grams]:
        """All n-grams of 1 to ``order`` words; none reaches over the end of a text."""
        n = len(self.codes)
        lengths = np.diff(self.ends, prepend=0)
        place = np.arange(n) - np.repeat(self.ends - lengths, lengths)
        first = np.empty(len(self.words), np.int64)
        first[self.codes[::-1]] = np.arange(n - 1, -1, -1)
        hashes = self.words[self.codes]
        found, rolled = [Grams(self.words, first, self.codes.astype(np.int64))], hashes
        for size in range(2, order + 1):
            rolled = np.append(np.uint64(0), mixed(rolled[:-1] * STEP + hashes[1:]))
            inside = np.flatnonzero(place >= size - 1)
            keys, first, own = np.unique(rolled[inside] & ~LOW_BITS, return_index=True, return_inverse=True)
            at = np.full(n, -1)
            at[inside] = own
            found.append(Grams(keys, inside[first], at))
        return found


def into_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``trains``) as one row for each block of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = raw_bytes(batch.column("text"))
            for first, end in pieces(offsets, BLOCK_BYTES):
                hashes, starts = word_hashes(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
                ends = starts[1:] + np.arange(1, end - first + 1)
                words = np.full(len(hashes) + end - first, END)
                inside = np.ones(len(words), bool)
                inside[ends - 1] = False
                words[inside] = hashes
                known, codes = np.unique(words, return_inverse=True)
                own = batch.slice(first, end - first)
                trains = np.asarray(own.column("trains").fill_null(False).to_numpy(zero_copy_only=False), bool)
                yield pa.RecordBatch.from_pydict({
                    "block": [number], "doc_ids": pa.ListArray.from_arrays([0, end - first], own.column("doc_id")), "trains": [trains.tolist()],
                    "n_words": [len(words)], "n_trained": [int(np.diff(ends, prepend=0)[trains].sum())],
                    "words": [packed(known)], "codes": [packed(codes.astype(np.int32))], "ends": [packed(ends.astype(np.int64))],
                })
                number += 1

    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType))])
    schema = schema.add("trains", T.ArrayType(T.BooleanType())).add("n_words", T.LongType()).add("n_trained", T.LongType())
    return docs.mapInArrow(run, schema.add("words", T.BinaryType()).add("codes", T.BinaryType()).add("ends", T.BinaryType()))


def corpus_counts(blocks: DataFrame, order: int, ranges: int) -> DataFrame:
    """How often the training texts hold each n-gram of each block.

    One row for each block, length and range of hashes; ``totals`` are in the order
    of the hashes.  The ``distinct`` of all rows of a length sum up to the number of
    different n-grams in the training texts.
    """
    bounds = (np.arange(1, ranges, dtype=object) * 2**64 // ranges).astype(np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.of(row)
                trains = np.repeat(np.array(row["trains"], bool), np.diff(block.ends, prepend=0))
                for size, grams in enumerate(block.grams(order), 1):
                    counts = np.bincount(grams.at[trains & (grams.at >= 0)], minlength=len(grams.keys))
                    cuts = [0, *np.searchsorted(grams.keys, bounds).tolist(), len(grams.keys)]
                    parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                    if parts:
                        yield pa.RecordBatch.from_pydict({
                            "size": [size] * len(parts), "range": [i for i, _, _ in parts], "block": [row["block"]] * len(parts),
                            "keys": [packed(np.diff(grams.keys[a:b], prepend=np.uint64(0))) for _, a, b in parts],
                            "counts": [packed(counts[a:b].astype(np.int64)) for _, a, b in parts],
                        })

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(data, np.uint64), dtype=np.uint64) for data in asked["keys"].to_pylist()]
        counts = np.concatenate([unpacked(data, np.int64) for data in asked["counts"].to_pylist()])
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, weights=counts).astype(np.int64)  # exact up to 2^53
        parts = np.split(totals[at], np.cumsum([len(own) for own in keys])[:-1])
        distinct = [int((totals > 0).sum())] + [0] * (len(parts) - 1)
        return pa.table({"block": asked["block"], "size": asked["size"], "range": asked["range"], "distinct": distinct, "totals": [packed(own) for own in parts]})

    wanted = blocks.select("block", "trains", "words", "codes", "ends")
    questions = wanted.mapInArrow(ask, "size long, range long, block long, keys binary, counts binary")
    return questions.groupBy("size", "range").applyInArrow(answer, "block long, size long, range long, distinct long, totals binary")


class Automaton:
    """The part of the model that the texts of one block can reach."""

    def __init__(self, block: Block, totals: list[np.ndarray], n: int, distinct: int, prior: float) -> None:
        """``totals`` has the corpus-wide counts of the block's n-grams; ``n`` and ``distinct`` count all training words."""
        grams = block.grams(len(totals))
        offsets = np.cumsum([0] + [len(own.keys) for own in grams])
        self.codes, self.root, self.width = block.codes, int(offsets[-1]), len(block.words)
        #: For each place: the n-grams that end there, numbered through all lengths.
        self.ending = [np.where(own.at < 0, -1, own.at + offset) for own, offset in zip(grams, offsets)]
        chance = (totals[0] + 1) / (n + distinct + 1)
        #: Of the arc that each n-gram is: the state from which it reads the last word, its weight and the state behind it.
        sources, weights = [np.full(len(totals[0]), self.root)], [np.log10(chance)]
        targets = [np.where((totals[0] > 0) & (len(totals) > 1), np.arange(len(totals[0])), self.root)]
        #: Of each state: the state without its first word, and the price of going there.
        fails, prices = [np.full(len(totals[0]), self.root)], []
        for size in range(1, len(grams)):
            own = grams[size]
            before, suffix = grams[size - 1].at[own.first - 1], grams[size - 1].at[own.first]
            chance = (totals[size] + prior * chance[suffix]) / (totals[size - 1][before] + prior)
            weights.append(np.log10(chance))
            sources.append(np.where(totals[size] > 0, before + offsets[size - 1], -1))  # no arc if the training texts lack it
            fails.append(suffix + offsets[size - 1])
            targets.append(np.arange(offsets[size], offsets[size + 1]) if size < len(grams) - 1 else fails[-1])
            prices.append(np.log10(prior / (totals[size - 1] + prior)))
        last = np.concatenate([own.first for own in grams])
        self.sources, self.labels = np.concatenate(sources), block.codes[last]
        self.weights, self.targets, self.fails, self.prices = (np.concatenate(own) for own in (weights, targets, fails, [*prices, []]))

    def score(self, begins: list[int], ends: list[int]) -> list[float]:
        """The base-10 logarithms of the probabilities of consecutive texts, given by their places."""
        near = np.unique(np.concatenate([own[begins[0] : ends[-1]] for own in self.ending]))
        near = near[near >= 0]
        near = near[self.sources[near] >= 0]
        arcs = dict(zip((self.sources[near] * self.width + self.labels[near]).tolist(), near.tolist()))
        weights, targets, fails, prices = map(memoryview, (self.weights, self.targets, self.fails, self.prices))
        scores = []
        for begin, end in zip(begins, ends):
            state, total = self.root, 0.0
            for code in self.codes[begin:end].tolist():
                while (arc := arcs.get(state * self.width + code)) is None:
                    total += prices[state]
                    state = fails[state]
                total += weights[arc]
                state = targets[arc]
            scores.append(total)
        return scores


def score_texts(docs: DataFrame, order: int = 3, prior: float = 64.0) -> DataFrame:
    """``doc_id``, ``trains``, counts and scores of each row of ``docs`` (``doc_id``, ``text``, ``trains``).

    The model learns from the rows that are true in ``trains``; NULL counts as false.
    Words are split at ASCII white space, with A-Z in lower case, and each text ends with
    one more token.  ``n_tokens`` counts them, ``n_known`` those that training texts hold,
    and ``train_tokens`` all tokens of training texts.  ``base_score`` is the logarithm
    (base 10) of the text's probability under add-one word counts, and ``score`` that of
    the n-gram model of the given ``order``, in which an n-gram's chance is its count plus
    ``prior`` times the chance without its first word, over the count of what comes before
    the last word plus ``prior``.

    A NULL or empty text has only its end.  Without training texts every word has
    probability one.  Repeated and missing ids are scored row by row.
    """
    blocks = saved(into_blocks(docs.select("doc_id", "text", "trains")), "text-blocks")
    words, trained = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.sum("n_trained"), F.lit(0))).first()
    counts = saved(corpus_counts(blocks, order, -(-words // RANGE_WORDS) or 1), "ngram-counts")
    distinct = counts.where("size = 1").agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]

    def score(block_rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = block_rows.drop_columns("doc_ids").to_pylist()[0]
        block = Block.of(row)
        parts: list[list[np.ndarray]] = [[] for _ in range(order)]
        for size, _, data in sorted(zip(*(answers[name].to_pylist() for name in ("size", "range", "totals")))):
            parts[size - 1].append(unpacked(data, np.int64))
        totals = [np.concatenate([np.empty(0, np.int64), *own]) for own in parts]
        automaton = Automaton(block, totals, trained, distinct, prior)
        begins = np.append(0, block.ends[:-1])
        seen, scores = totals[0][block.codes], []
        for first, end in pieces(np.append(0, block.ends), PART_WORDS):
            scores += automaton.score(begins[first:end].tolist(), block.ends[first:end].tolist())
        return pa.table({
            "doc_id": block_rows["doc_ids"].combine_chunks().flatten(), "trains": row["trains"], "n_tokens": np.diff(block.ends, prepend=0),
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), begins), "train_tokens": np.full(len(begins), trained),
            "base_score": np.add.reduceat(np.log10(seen + 1) - log10(trained + distinct + 1), begins), "score": scores,
        })

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("trains", T.BooleanType())])
    for name in ("n_tokens", "n_known", "train_tokens"):
        schema = schema.add(name, T.LongType())
    schema = schema.add("base_score", T.DoubleType()).add("score", T.DoubleType())
    wanted = blocks.select("block", "doc_ids", "trains", "words", "codes", "ends")
    return wanted.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, schema)
