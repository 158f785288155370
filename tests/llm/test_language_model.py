"""Scores of the n-gram automaton against chances computed straight from counts."""

import re
from collections import Counter
from math import log10

import pytest

from shelfwise.llm import language_model

#: Invented texts; some of them only score.
TEXTS = [
    ("the cat sat on the mat", True), ("the cat sat on the hat", True), ("The CAT ate", True), (None, True), ("", False), ("a  a\ta\na a a", True),
    ("the dog sat on the mat the cat sat", False), ("nothing known here", False), ("the cat sat on the mat", True), ("É é", None),
]


def expected_scores(texts, order, prior):
    """Counts and scores of each text, by the definition."""
    counts = Counter()
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")), None] for text, _ in texts]
    for words, (_, trains) in zip(split, texts):
        if trains:
            counts.update(tuple(words[i : i + size]) for size in range(1, order + 1) for i in range(len(words) - size + 1))
    total, distinct = (sum(f(c) for gram, c in counts.items() if len(gram) == 1) for f in (int, bool))

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + distinct + 1)
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    for words in split:
        score = sum(log10(chance(tuple(words[max(0, i - order + 1) : i + 1]))) for i in range(len(words)))
        yield len(words), sum(counts[word,] > 0 for word in words), total, sum(log10(chance((word,))) for word in words), score


@pytest.mark.parametrize("order", [1, 2, 4])
@pytest.mark.parametrize("part_words", [3, 1000])
def test_scores_equal_the_definition(spark, monkeypatch, order, part_words):
    monkeypatch.setattr(language_model, "PART_WORDS", part_words)
    docs = spark.createDataFrame([(i, text, trains, "x") for i, (text, trains) in enumerate(TEXTS)], "doc_id long, text string, trains boolean, score string")
    found = sorted(language_model.score_texts(docs, order=order, prior=2.0).collect())
    assert len(found) == len(TEXTS)
    for row, expected in zip(found, expected_scores(TEXTS, order, 2.0)):
        assert tuple(row[2:]) == pytest.approx(expected)


def test_no_documents_and_no_training_texts(spark):
    schema = "doc_id long, text string, trains boolean"
    assert language_model.score_texts(spark.createDataFrame([], schema)).count() == 0
    row = language_model.score_texts(spark.createDataFrame([(None, "a b", False)], schema)).first()
    assert tuple(row) == (None, False, 3, 0, 0, 0.0, 0.0)
