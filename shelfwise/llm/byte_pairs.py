"""Byte-level BPE encoding and decoding in linear time.

The merge procedure repeatedly joins the pair of lowest rank.  The same ids
come out of a search: take the longest token at each place, and step back when
two neighbours could not have stood side by side after all merges.
"""

from __future__ import annotations

import base64
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.common import map_batches

#: Splits a text into the pieces that are encoded one by one, as the vocabulary's publisher gives it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces and token pairs remembered per Python worker; beyond this the memory starts afresh.
#: Workers keep it between jobs.  Most pieces beyond the frequent ones never come again.
REMEMBERED = 200_000
#: Later than every rank.
NEVER = 1 << 60


class BytePairCoder:
    """Encodes and decodes with the ranks of one vocabulary: ``tokens[id]`` is the token's bytes."""

    def __init__(self, tokens: dict[int, bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in tokens.items()}
        self.pattern = regex.compile(pattern)
        self.pieces: dict[str, bytes] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for rank, token in tokens.items():
            parts = self.merge(token, below=rank)
            if len(parts) == 2:
                self.halves[rank] = (parts[0], parts[1])
            if len(parts) <= 2:  # others can never come out of the merges
                self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()

    def merge(self, piece: bytes, below: int = NEVER) -> list[int]:
        """The ids of a short piece by the merge procedure itself, with the ranks under ``below``."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave the two tokens side by side; remembered per pair."""
        pair = (left, right)
        known = self.neighbours.get(pair)
        if known is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            known = self.neighbours[pair] = self.stays_apart(left, right)
        return known

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever joined the parts that met at the border of the two tokens.

        It undoes the merges from the last to the first.  The parts at the border
        would have been joined if their own rank came before the merge that took
        either of them away; of equal ranks the leftmost merge comes first.
        """
        left_until = right_until = NEVER
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right], NEVER)
            if joined < left_until and joined <= right_until and joined != NEVER:
                return False
            left_halves, right_halves = self.halves.get(left), self.halves.get(right)
            if left_halves and (not right_halves or left > right):
                left, left_until = left_halves[1], left
            elif right_halves:
                right, right_until = right_halves[0], right
            else:
                return True

    def search(self, piece: bytes) -> list[int]:
        """The ids of a piece of any length, in time linear in it."""
        choices: list[list[tuple[int, int]]] = [[] for _ in piece]
        for last, (rank, length) in self.automaton.iter(piece.decode("latin-1")):
            choices[last - length + 1].append((rank, length))  # shortest first
        chosen: list[tuple[int, int]] = []
        place = 0
        while place < len(piece):
            # A choice that fails is popped for good: whether the rest can be
            # encoded after a place doesn't depend on how the place was reached.
            while choices[place]:
                rank, length = choices[place][-1]
                if (place + length == len(piece) or choices[place + length]) and (not chosen or self.compatible(chosen[-1][0], rank)):
                    chosen.append((rank, length))
                    place += length
                    break
                choices[place].pop()
            else:
                place -= chosen.pop()[1]
                choices[place].pop()
        return [rank for rank, _ in chosen]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        pieces = self.pattern.findall(text)
        known = self.pieces
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) >= REMEMBERED:
                known.clear()
            for piece in pieces:
                if piece not in known:
                    known[piece] = struct.pack(f"<{len(ids := self.search(piece.encode()))}I", *ids)
            return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids, as ``encode`` returns them, stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[int, bytes]:
    """Tokens by id from a rank file: on each line base64 of the bytes, a space, the id."""
    with open(path, encoding="ascii") as lines:
        return {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}


_coders: dict[int, BytePairCoder] = {}


def _coder(tokens: Broadcast) -> BytePairCoder:
    """One coder per Python worker and vocabulary."""
    key = hash(tuple(sorted(tokens.value.items())[-100:]))
    if key not in _coders:
        _coders[key] = BytePairCoder(tokens.value)
    return _coders[key]


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (the text's token ids, 32-bit little-endian) and ``decoded`` (the bytes they stand for).

    A NULL or empty text has no ids.  The vocabulary is read where the job is
    started and sent to the workers; its size doesn't depend on the documents.
    Existing columns named ``ids`` or ``decoded`` are replaced.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    kept = docs.drop("ids", "decoded")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = _coder(tokens)
        ids = [coder.encode(value.as_py() or "") for value in batch.column(text)]
        columns = [*batch.columns, pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "ids", "decoded"])

    return map_batches(kept, work, T.StructType([*kept.schema.fields, T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())]))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens`` and SHA-256 digests of its ids and of the decoded bytes."""
    coded = encode_documents(docs.select("doc_id", "text"), rank_file)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
