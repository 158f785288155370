"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions and labels every position;
a document's probabilities are those of its positions, pooled.  Texts are cut
into stretches of equal length, so that a worker reads thousands of them side by
side, and every byte of a text is read.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.common import map_batches
from shelfwise.llm.words import pieces, raw_bytes

#: Units in each direction, and the bytes of a stretch.
HIDDEN, STRETCH = 8, 64
#: Stretches that are read at a time, and the answer for texts without letters.
SIDE_BY_SIDE, UNKNOWN = 4096, "und"
#: Byte that fills up the last stretch of a text; it never occurs in UTF-8.
PAD = 255


@dataclass
class Direction:
    """One direction of the network: input weights by byte, recurrent weights, and biases of three gates."""

    inputs: np.ndarray  # (256, 3 * HIDDEN): update, reset, candidate
    gates: np.ndarray  # (2 * HIDDEN, HIDDEN)
    candidate: np.ndarray  # (HIDDEN, HIDDEN)

    def run(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (step, HIDDEN, stretch) for bytes (step, stretch); ``keep`` gets what the gradients need."""
        state = np.zeros((HIDDEN, steps.shape[1]), np.float32)
        states = np.empty((len(steps), HIDDEN, steps.shape[1]), np.float32)
        table = np.ascontiguousarray(self.inputs.T)
        for t, byte in enumerate(steps):
            given = table.take(byte, axis=1)
            gates = np.tanh(0.5 * (self.gates @ state + given[: 2 * HIDDEN])) * 0.5 + 0.5
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(self.candidate @ (reset * state) + given[2 * HIDDEN :])
            if keep is not None:
                keep.append((byte, state, update, reset, new))
            state = state + update * (new - state)
            states[t] = state
        return states

    def gradients(self, kept: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the three weights by backpropagation through time; ``wanted`` are those of the states."""
        inputs, gates, candidate = np.zeros_like(self.inputs), np.zeros_like(self.gates), np.zeros_like(self.candidate)
        later = np.zeros_like(wanted[0])
        for (byte, state, update, reset, new), own in zip(reversed(kept), wanted[::-1], strict=True):
            later = later + own
            to_new = later * update * (1 - new * new)
            to_reset_state = self.candidate.T @ to_new
            to_gates = np.concatenate([later * (new - state) * update * (1 - update), to_reset_state * state * reset * (1 - reset)])
            candidate += to_new @ (reset * state).T
            gates += to_gates @ state.T
            np.add.at(inputs, byte, np.concatenate([to_gates, to_new]).T)
            later = later * (1 - update) + to_reset_state * reset + self.gates.T @ to_gates
        return [inputs, gates, candidate]


@dataclass
class Network:
    """Both directions and the layer that labels a position; ``languages`` names the labels."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray  # (languages, 2 * HIDDEN)
    bias: np.ndarray  # (languages, 1)

    def probabilities(self, stretches: np.ndarray) -> np.ndarray:
        """Log-probabilities of the languages summed over the positions of each stretch: (stretch, language)."""
        steps = np.ascontiguousarray(stretches.T)
        ahead, behind = self.forward.run(steps), self.backward.run(steps[::-1])[::-1]
        total = np.zeros((len(self.languages), steps.shape[1]), np.float32)
        for t in range(len(steps)):
            scores = self.output[:, :HIDDEN] @ ahead[t] + self.output[:, HIDDEN:] @ behind[t] + self.bias
            scores -= scores.max(axis=0)
            scores -= np.log(np.exp(scores).sum(axis=0))
            total += np.where(steps[t] != PAD, scores, 0)
        return total.T


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in padded stretches, and for each text the number of stretches before it, plus the total."""
    lengths = np.diff(offsets)
    starts = np.append(0, np.cumsum(-(-lengths // STRETCH)))
    stretches = np.full(starts[-1] * STRETCH, PAD, np.uint8)
    stretches[np.arange(len(data)) + np.repeat(starts[:-1] * STRETCH - offsets[:-1], lengths)] = data
    return stretches.reshape(-1, STRETCH), starts


def train(texts: list[bytes], labels: list[str], rounds: int = 240, batch: int = 256, rate: float = 0.02, seed: int = 7) -> Network:
    """A network fitted to labelled texts with Adam; all languages are drawn equally often."""
    languages, random = sorted(set(labels)), np.random.default_rng(seed)
    data = pa.array(texts, pa.large_binary())
    stretches, starts = cut(*raw_bytes(data))
    of = np.repeat([languages.index(label) for label in labels], np.diff(starts))
    groups = [np.flatnonzero(of == i) for i in range(len(languages))]

    def draw(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * 0.3).astype(np.float32)

    network = Network(
        languages, *[Direction(draw(256, 3 * HIDDEN), draw(2 * HIDDEN, HIDDEN), draw(HIDDEN, HIDDEN)) for _ in range(2)],
        draw(len(languages), 2 * HIDDEN), np.zeros((len(languages), 1), np.float32),
    )
    weights = [w for d in (network.forward, network.backward) for w in (d.inputs, d.gates, d.candidate)] + [network.output, network.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for done in range(1, rounds + 1):
        chosen = random.integers(len(languages), size=batch)
        rows = np.array([random.choice(groups[i]) for i in chosen])
        steps = np.ascontiguousarray(stretches[rows].T)
        ahead_kept: list = []
        behind_kept: list = []
        states = np.concatenate([network.forward.run(steps, ahead_kept), network.backward.run(steps[::-1], behind_kept)[::-1]], axis=1)
        scores = np.einsum("lh,thb->tlb", network.output, states) + network.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = scores / scores.sum(axis=1, keepdims=True)
        error[:, chosen, np.arange(batch)] -= 1
        error *= (steps != PAD)[:, None, :] / max(1, (steps != PAD).sum())
        to_states = np.einsum("lh,tlb->thb", network.output, error)
        found = [
            *network.forward.gradients(ahead_kept, to_states[:, :HIDDEN]), *network.backward.gradients(behind_kept, to_states[::-1, HIDDEN:]),
            np.einsum("tlb,thb->lh", error, states), error.sum(axis=(0, 2))[:, None],
        ]
        for weight, gradient, mean, square in zip(weights, found, means, squares, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            weight -= rate * (mean / (1 - 0.9**done)) / (np.sqrt(square / (1 - 0.99**done)) + 1e-7)
    return network


def drawn_stretches(text: bytes, most: int) -> bytes:
    """At most ``most`` stretches from anywhere in ``text``, in their order; equal texts give the same ones."""
    count = -(-len(text) // STRETCH)
    if count <= most:
        return text
    places = np.sort(np.random.default_rng(zlib.crc32(text)).choice(count, most, replace=False)).tolist()
    return b"".join(text[place * STRETCH : (place + 1) * STRETCH] for place in places)


def learn_languages(labelled: DataFrame, per_language: int = 300, most_bytes: int = 4000) -> Network | None:
    """A network learnt from ``doc_id``, ``text`` and ``lang``; None if no text is labelled.

    The fit takes about ``per_language`` documents of each language, drawn by hashed
    ``doc_id``, and of each about ``most_bytes`` bytes in stretches from anywhere in
    its text, whatever the size of the table.  ``doc_id`` serves for nothing else.
    """
    known = labelled.where("lang is not null and text is not null")
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) <= per_language / F.col("n")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        parts = pa.array([drawn_stretches(text, -(-most_bytes // STRETCH)) for text in texts], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column("lang"), parts], names=["lang", "part"])

    chosen = known.join(F.broadcast(counts), "lang").where(drawn).select("lang", "text")
    rows = sorted((row["lang"], bytes(row["part"])) for row in map_batches(chosen, work, "lang string, part binary").collect() if row["part"])
    return train([part for _, part in rows], [lang for lang, _ in rows]) if rows else None


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the pooled probability of that language.

    The whole text is read.  A text that is NULL or has no letter is ``und`` with
    score 0, as is every text if there is no network.  Columns of these names are
    replaced.
    """
    kept = docs.drop("lang_pred", "score", "_readable").withColumn("_readable", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = raw_bytes(batch.column("text"))
        found: list[str] = []
        scores: list[float] = []
        for first, end in pieces(offsets) if network else []:
            bounds = offsets[first : end + 1]
            stretches, starts = cut(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            sums = np.zeros((len(stretches) + 1, len(network.languages)))
            for i in range(0, len(stretches), SIDE_BY_SIDE):
                sums[i + 1 : i + 1 + SIDE_BY_SIDE] = network.probabilities(stretches[i : i + SIDE_BY_SIDE])
            sums = np.cumsum(sums, axis=0)
            pooled = np.exp((sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(1, np.diff(bounds))[:, None])
            found += [network.languages[i] for i in pooled.argmax(axis=1)]
            scores += (pooled.max(axis=1) / pooled.sum(axis=1)).tolist()
        readable = [ok and bool(network) for ok in batch.column("_readable").to_pylist()]
        named = [lang if ok else UNKNOWN for lang, ok in zip(found or readable, readable, strict=True)]
        scored = [score if ok else 0.0 for score, ok in zip(scores or readable, readable, strict=True)]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(named, pa.string()), pa.array(scored, pa.float64())], names=schema.names)

    return map_batches(kept, work, schema)
