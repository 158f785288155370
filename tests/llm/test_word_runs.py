"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np
import pytest

from shelfwise.llm.corpus_queries import digest_word_runs
from shelfwise.llm.word_runs import WaveletTree, collapse_runs


def all_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        first = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - first >= max(least, 2 * period):
                    found.setdefault((first, i + period), period)
                first = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def odd_texts():
    draw = random.Random(7)
    texts = [None, "", " \t\n", "a", "a " * 11, "a " * 12, "A a " * 30, "ab\x0bcd " * 40, " x y " * 9]
    for _ in range(120):
        words = [draw.choice("abcde"[: draw.randint(1, 5)]) for _ in range(draw.randint(1, 150))]
        period = draw.randint(1, len(words))
        texts.append(" ".join(words[i % period] if draw.random() > 0.01 else "z" for i in range(len(words))))
    return texts + texts[-3:]


def test_wavelet_tree_answers_like_a_sorted_slice():
    values = np.random.default_rng(3).permutation(100)
    tree = WaveletTree(values)
    first, end = np.array([0, 10, 50, 99]), np.array([100, 60, 51, 100])
    assert tree.below(first, end, np.full(4, 40)).tolist() == [int((values[a:b] < 40).sum()) for a, b in zip(first, end)]
    assert tree.ranked(first, end, np.array([7, 30, 0, 0])).tolist() == [int(np.sort(values[a:b])[k]) for a, b, k in zip(first, end, [7, 30, 0, 0])]


def test_runs_and_collapsed_texts_equal_a_full_search(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    for row in collapse_runs(docs).collect():
        words = (texts[row.doc_id] or "").encode().split()
        expected = all_runs(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == expected
        assert row.collapsed.encode() == b" ".join(word for i, word in enumerate(words) if i not in dropped)


def test_digest_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x y " * 6 + "z " * 12), (None, None)], "doc_id long, text string")
    rows = {row.doc_id: row for row in digest_word_runs(docs).collect()}
    assert rows[1][1:6] == (2, 0, 12, 2, 6000)
    assert rows[None][1:6] == (0, None, None, None, None)


@pytest.mark.parametrize("words", [20_000])
def test_one_word_over_and_over_takes_no_long(spark, words):
    docs = spark.createDataFrame([(1, "the " * words)], "doc_id long, text string")
    assert collapse_runs(docs).first().runs == [(0, words, 1)]


def test_no_documents_give_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
