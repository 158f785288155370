"""The latent space of leak search against a plain computation from all passages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from shelfwise.llm import decontamination
from shelfwise.llm.words import raw_bytes, word_hashes


def test_all_passages_of_all_documents_shape_the_space(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "RANK", 2)
    monkeypatch.setattr(decontamination, "BALANCE", 10, raising=False)
    monkeypatch.setattr(decontamination, "FITTED", 10, raising=False)
    words = [f"word{i}" for i in range(12)]
    draw = random.Random(3)
    texts = [" ".join(draw.choices(words[i % 3 * 4 :][:5] + ["other"], k=90)) for i in range(60)] + [None, "", "other"]
    asked = [" ".join(words[:6]), " ".join(words[5:])]
    benchmark = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    items = decontamination.read_items(benchmark)
    weights = np.linspace(0, 2, len(items.hashes)).astype(np.float32)  # the first word has none

    def passages(texts, width):
        hashes, starts = word_hashes(*raw_bytes(pa.array(texts, pa.string())))
        numbers = items.numbers(hashes)
        found = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            for start in range(a, b, width):
                own = numbers[start : min(b, start + width)]
                found.append(np.bincount(own[own >= 0], minlength=len(weights)) * weights)
        return np.array(found, float)

    documents, own = passages(texts, decontamination.PASSAGES[-1]), passages(asked, 1000)
    expected = np.random.default_rng(5).standard_normal((len(weights), 2)).astype(np.float32)
    for product in (own.T @ own, documents.T @ documents * 10 / len(texts) + own.T @ own):
        expected = np.linalg.qr(product @ expected)[0]

    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    found = decontamination.latent_space(docs, len(texts), spark.sparkContext.broadcast(items), weights)
    assert np.allclose(found @ found.T, expected @ expected.T, atol=1e-3)
