"""Which tokens of two tokenizers cover the same bytes, and how widely each pair of them is used.

Both tokenizers encode a text, and their tokens become tables of start bytes.  As-of
merges look up the token of the other side that covers each start; both directions
together give all overlaps.  Where tokens of both sides end at the same byte, a group
ends.

Neither tokenizer joins what a non-space and a following space separate, so texts are
cut there, and each distinct piece is encoded once for as long as a task remembers it.
Pairs of token ids are counted over the whole corpus by the number of documents that
link them; these counts then come back to the blocks of documents that hold the pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shelfwise.llm.common import saved
from shelfwise.llm.language_model import packed, unpacked
from shelfwise.llm.words import pieces, raw_bytes

#: Bytes of text in a block of documents and in one merge, and pieces of text that a task remembers.
BLOCK_BYTES, MERGE_BYTES, REMEMBERED = 8 << 20, 1 << 20, 400_000
#: Spaces at which texts are cut, and texts in which these aren't simply all spaces.
CUT, SPACED = re.compile(r"(?<=\S) (?=.)", re.DOTALL), re.compile(r"\s |^ | \Z")
#: Pieces that are encoded in one string.
TOGETHER = 500
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Side:
    """The tokens of all remembered pieces under one tokenizer, end to end."""

    def __init__(self, spelled: list[bytes]) -> None:
        self.spelled, self.sizes = spelled, np.array([len(token) for token in spelled])
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def add(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[str]) -> np.ndarray:
        """Remembers the tokens of further pieces and tells which of them give back their text behind a space."""
        joined = [pieces[i : i + TOGETHER] for i in range(0, len(pieces), TOGETHER)]
        same, added = [], []
        for own, ids in zip(joined, encode([" ".join(own) for own in joined]), strict=True):
            texts = [b" " + piece.encode() for piece in own]
            ids, lengths = np.array(ids, np.int32), np.fromiter(map(len, texts), np.int64)
            if b"".join(map(self.spelled.__getitem__, ids.tolist())) == b"".join(texts):
                counts = np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(lengths)) + 1, prepend=0)
                same.append(np.ones(len(own), bool))
            else:
                apart = encode(own)
                counts, ids = np.fromiter(map(len, apart), np.int64), np.fromiter(chain.from_iterable(apart), np.int32)
                same.append(np.array([b"".join(map(self.spelled.__getitem__, part)) == text for part, text in zip(apart, texts, strict=True)]))
            added.append((ids, counts))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in added)])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.concatenate([counts for _, counts in added])))
        return np.concatenate(same)

    def keep(self, pieces: int) -> None:
        """Forgets all but the first ``pieces``."""
        self.ids, self.ends = self.ids[: self.ends[pieces]].copy(), self.ends[: pieces + 1].copy()

    def tokens(self, codes: np.ndarray, docs: np.ndarray) -> pd.DataFrame:
        """One row for each token of the pieces ``codes``: ``doc``, ``start``, ``end``, ``id`` and its ``place``."""
        counts = self.ends[codes + 1] - self.ends[codes]
        ids = self.ids[np.arange(counts.sum()) + np.repeat(self.ends[codes] - np.cumsum(counts) + counts, counts)]
        end = np.cumsum(self.sizes[ids])
        return pd.DataFrame({"doc": np.repeat(docs, counts), "start": end - self.sizes[ids], "end": end, "id": ids, "place": np.arange(len(ids))})


class Encoders:
    """A byte-level BPE vocabulary (a) and a sentence-piece model (b)."""

    def __init__(self, path_a: str, path_b: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        self.a, self.b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        self.spelled_a = [bytes(letters[letter] for letter in self.a.id_to_token(i) if letter in letters) for i in range(self.a.get_vocab_size())]
        self.spelled_b = [self.piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        #: How an id is written in a list of groups: followed by a comma, or by the mark after the last one of its side.
        self.written = [f"{i}{mark}" for marks, own in ((",|", self.spelled_a), (",;", self.spelled_b)) for i in range(len(own)) for mark in marks]
        self.known: dict[str, int] = {}
        self.faithful = np.empty(0, bool)
        self.sides = Side(self.spelled_a), Side(self.spelled_b)

    @staticmethod
    def piece_bytes(piece: str) -> bytes:
        byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        """Keeps the first quarter of the pieces, as frequent ones are met first."""
        left = len(self.known) // 4
        self.known = dict(islice(self.known.items(), left))
        self.faithful = self.faithful[:left]
        for side in self.sides:
            side.keep(left)

    def encode_a(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)]

    def encode_b(self, texts: list[str]) -> list[list[int]]:
        return self.b.encode(texts, num_threads=1)  # it adds the space itself

    def codes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the pieces of all ``texts``, and how many each text has."""
        if len(self.known) > REMEMBERED:
            self.forget()
        cut = [[] if not text else CUT.split(text) if SPACED.search(text) else text.split(" ") for text in texts]
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        # a piece that ends in white space can't stand before others
        for own in ([piece for piece in new if not piece[-1:].isspace()], *([piece] for piece in new if piece[-1:].isspace())):
            if own:
                self.known.update(zip(own, range(len(self.known), len(self.known) + len(own))))
                same = self.sides[0].add(self.encode_a, own) & self.sides[1].add(self.encode_b, own)
                self.faithful = np.append(self.faithful, same)
        counts = np.array([len(own) for own in cut], np.int64)
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, counts.sum()), counts

    def align(self, texts: list[str]) -> tuple[dict[str, list], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and group digests of each text; then text, pair of ids and number of links for all distinct pairs in texts."""
        codes, counts = self.codes(texts)
        docs = np.repeat(np.arange(len(texts)), counts)
        lost = np.bincount(docs, weights=~self.faithful[codes], minlength=len(texts)) > 0
        a, b = (side.tokens(codes[~lost[docs]], docs[~lost[docs]]) for side in self.sides)

        under_a = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
        under_b = pd.merge_asof(b, a, on="start", by="doc", suffixes=("_b", "_a"))
        under_b = under_b[~np.isin(b["start"], a["start"], assume_unique=True)]  # tokens that start together are linked already
        links = pd.concat([under_a[["doc", "id_a", "id_b"]], under_b[["doc", "id_a", "id_b"]]])
        pairs = links["id_a"].to_numpy(np.int64) * len(self.spelled_b) + links["id_b"].to_numpy(np.int64)
        every = len(self.spelled_a) * len(self.spelled_b)
        found, times = np.unique(links["doc"].to_numpy() * every + pairs, return_counts=True)

        last_a, last_b = np.isin(a["end"], b["end"], assume_unique=True), np.isin(b["end"], a["end"], assume_unique=True)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        listed = np.empty(len(a) + len(b), np.int64)
        listed[a["place"] + np.searchsorted(group_b, group_a)] = 2 * a["id"] + last_a
        listed[b["place"] + np.searchsorted(group_a, group_b, "right")] = 2 * (b["id"] + len(self.spelled_a)) + last_b
        n_a, n_b = (np.bincount(side["doc"], minlength=len(texts)) for side in (a, b))
        ends = np.cumsum(n_a + n_b).tolist()
        written = ["".join(map(self.written.__getitem__, listed[start:end].tolist()))[:-1] for start, end in zip([0, *ends], ends)]
        rows = {
            "n_a": n_a.tolist(), "n_b": n_b.tolist(), "n_groups": np.bincount(a["doc"][last_a], minlength=len(texts)).tolist(),
            "n_links": np.bincount(links["doc"], minlength=len(texts)).tolist(),
            "groups_sha256": [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in written],
        }
        return rows, found // every, found % every, times


@lru_cache(1)
def encoders(path_a: str, path_b: str) -> Encoders:
    """One for each worker process."""
    return Encoders(path_a, path_b)


def aligned_blocks(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``docs`` as one row for each block of documents, with its distinct ``pairs`` of ids and which documents hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, both = TaskContext.get().partitionId() << 32, encoders(path_a, path_b)
        for batch in batches:
            _, offsets = raw_bytes(batch.column("text"))
            for first, end in pieces(offsets, BLOCK_BYTES):
                rows: dict[str, list] = {name: [] for name in (*COUNTS, "groups_sha256")}
                held: list[tuple[np.ndarray, ...]] = []
                for a, b in pieces(offsets[first : end + 1], MERGE_BYTES):
                    texts = batch.column("text").slice(first + a, b - a).fill_null("").to_pylist()
                    found, of, pair, times = both.align(texts)
                    held.append((of + a, pair, times))
                    for name, values in found.items():
                        rows[name] += values
                of, pair, times = (np.concatenate(parts) for parts in zip(*held))
                pairs, at, n_docs = np.unique(pair, return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "block": [number], "doc_ids": pa.ListArray.from_arrays([0, end - first], batch.column("doc_id").slice(first, end - first)),
                    **{name: [values] for name, values in rows.items()}, "pairs": [packed(pairs)], "n_docs": [packed(n_docs)],
                    "ends": [packed(np.cumsum(np.bincount(of, minlength=end - first)))], "at": [packed(at.astype(np.int32))], "times": [packed(times.astype(np.int32))],
                })
                number += 1

    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType))])
    for name in COUNTS:
        schema = schema.add(name, T.ArrayType(T.LongType()))
    schema = schema.add("groups_sha256", T.ArrayType(T.StringType()))
    for name in ("pairs", "n_docs", "ends", "at", "times"):
        schema = schema.add(name, T.BinaryType())
    return docs.mapInArrow(run, schema)


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each row of ``docs`` (``doc_id``, ``text``).

    ``path_a`` names a byte-level BPE vocabulary of the tokenizers library, which encodes
    a space and the text; ``path_b`` names a sentence-piece model, which adds the space.
    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the smallest stretches at whose ends
    tokens of both sides end, and ``n_links`` the pairs of tokens that share bytes.
    ``groups_sha256`` digests the ids of all groups, written ``a1,a2|b1;a3|b2,b3``.
    The count of a pair of ids is the number of documents that link it somewhere:
    ``count_sum`` sums it over the links, and ``n_best`` counts links to a partner
    with the highest count that the id of side a has anywhere.

    A text that is NULL or empty, or that the tokens of a side don't spell, has zeros and
    an empty ``groups_sha256``.  Rows are independent documents, so repeated and missing
    ids do no harm; other columns are left out.
    """
    blocks = saved(aligned_blocks(docs.select("doc_id", "text"), path_a, path_b), "aligned")
    n_pieces = sentencepiece.SentencePieceProcessor(model_file=path_b).get_piece_size()

    def each_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs = unpacked(row["pairs"], np.int64)
                if len(pairs):
                    yield pa.RecordBatch.from_pydict({"block": np.full(len(pairs), row["block"]), "pair": pairs, "n_docs": unpacked(row["n_docs"], np.int64)})

    held = blocks.select("block", "pairs", "n_docs").mapInArrow(each_pair, "block long, pair long, n_docs long")
    counts = saved(held.groupBy("pair").agg(F.sum("n_docs").alias("count")), "pair-counts")
    id_a = F.floor(F.col("pair") / n_pieces)
    highest = counts.groupBy(id_a.alias("id_a")).agg(F.max("count").alias("highest"))  # no more rows than side a has ids
    ranked = counts.withColumn("id_a", id_a).join(F.broadcast(highest), "id_a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = held.select("block", "pair").join(ranked, "pair")

    def finish(block_rows: pa.Table, answered: pa.Table) -> pa.Table:
        row = block_rows.select(["ends", "at", "times"]).to_pylist()[0]
        order = np.argsort(answered["pair"].to_numpy())
        ends, at, times = unpacked(row["ends"], np.int64), unpacked(row["at"], np.int32), unpacked(row["times"], np.int32)
        count, best = answered["count"].to_numpy()[order], answered["best"].to_numpy()[order]

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)

        columns = {name: block_rows[name].combine_chunks().flatten() for name in ("doc_ids", *COUNTS)}
        columns |= {"n_best": per_text(times * best[at]), "count_sum": per_text(times * count[at])}
        return pa.table(columns | {"groups_sha256": block_rows["groups_sha256"].combine_chunks().flatten()}).rename_columns(schema.names)

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)])
    for name in (*COUNTS, "n_best", "count_sum"):
        schema = schema.add(name, T.LongType())
    schema = schema.add("groups_sha256", T.StringType())
    return blocks.drop("pairs", "n_docs").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)
