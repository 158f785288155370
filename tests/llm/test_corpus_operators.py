"""Corpus operators on small tables made for the tests, with odd rows and plain Python answers."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import (
    byte_pairs,
    conversations,
    decontamination,
    html_text,
    language_id,
    license_scan,
    near_duplicates,
    quality,
    repeated_lines,
    sharding,
)
from shelfwise.llm.components import connected_components

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch mossy north ocean pearl quartz ridge stone tidal".split()
SCHEMA = "doc_id long, text string, lang string, doomed string"


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, repeated lines, and NULL, empty, blank and repeated rows."""
    shared = "This line stands in many documents of the table."
    rows = [(i, f"{prose(i, 60)}\n{'  ' * (i % 2)}{shared.upper() if i % 3 else shared}\n{prose(i + 100, 5)}", "en", "x") for i in range(8)]
    rows += [(20 + i, prose(7, 200) + f" changed{i}" * (i % 3), "en", None) for i in range(6)]
    rows += [(40, None, "en", "x"), (41, "", None, None), (42, " \n\t ", "en", ""), (43, "one", "en", "x"), (43, "one", "en", "x")]
    rows += [(None, prose(7, 200), None, None), (44, "é" * 45, "fr", "x"), (45, "a " * 3000, "en", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_are_gapless_and_grow_only_into_the_new_one(docs):
    rows = sharding.assign_shards(docs, [1.0, 2.0, 1.0]).collect()
    assert len(rows) == docs.count()
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 3)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_shards_follow_their_weights(spark):
    drawn = spark.range(20_000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("shard"))
    assert 0.73 < drawn.agg(F.avg("shard")).first()[0] < 0.77
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.lit(1), [1.0, 0.0])


def test_encoding_equals_the_merges_and_comes_back(docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.read_ranks(path)
    expected = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks={t: r for r, t in tokens.items()}, special_tokens={})
    for row in byte_pairs.encode_documents(docs, path).collect():
        ids = memoryview(bytes(row["ids"])).cast("I").tolist()
        assert ids == expected.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(31)} | {100 + i: 100 for i in range(40)}


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(docs):
    rows = [(row["doc_id"], shingles(row["text"], 3)) for row in docs.collect()]
    parent = {i: i for i, _ in rows}
    for _ in rows:
        for a, one in rows:
            for b, other in rows:
                if None not in (a, b) and one and 100 * len(one & other) >= 85 * len(one | other):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    for row in near_duplicates.similar_documents(docs, width=3, percent=85).collect():
        assert row["component_id"] == parent[row["doc_id"]]
        assert row["kept"] == (row["component_id"] == row["doc_id"])


def test_repeated_lines_stay_in_the_last_document(docs):
    holders = defaultdict(set)
    for row in docs.where("doc_id is not null").collect():
        for line in (row["text"] or "").split("\n"):
            if len(line.strip(" \t\n\x0b\f\r")) >= 40:
                holders[line.strip(" \t\n\x0b\f\r").lower()].add(row["doc_id"])
    last = {line: max(ids) for line, ids in holders.items() if len(ids) >= 5}
    assert last
    before = Counter((row["doc_id"], row["text"]) for row in docs.collect())
    expected = Counter()
    for (doc_id, text), n in before.items():
        kept = [x for x in (text or "").split("\n") if doc_id is None or last.get(x.strip(" \t\n\x0b\f\r").lower(), doc_id) == doc_id]
        expected[doc_id, "\n".join(kept) if text is not None else None] += n
    assert Counter((row["doc_id"], row["text"]) for row in repeated_lines.drop_repeated_lines(docs).collect()) == expected


def test_only_the_longest_logs_are_rendered(spark):
    # Made-up chat turns: conversation 2 continues 1, 3 repeats 2, 4 forks from 1.
    said = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), ("assistant", "bye")]
    turns = [(1, i, *said[i]) for i in range(2)] + [(c, i, *said[i]) for c in (2, 3) for i in range(4)] + [(4, 0, *said[0]), (4, 1, "assistant", "no")]
    turns += [(4, 1, "assistant", "no"), (None, 0, "user", "lost")]
    rows = {row["conv_id"]: row for row in conversations.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(rows) == {2, 4, None}
    assert (rows[2]["n_turns"], rows[2]["n_logs"], rows[4]["n_turns"]) == (4, 2, 2)
    assert rows[2]["text"].count("<|im_end|>") == 4


def test_turns_without_a_conversation_stay_apart(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame([(None, 0, "user", "one"), (None, 1, "user", "two"), (None, 1, "user", "two"), (1, 0, "user", "one")], "conv_id long, turn long, role string, text string")
    rows = conversations.format_conversations(turns).collect()
    said = sorted((row["conv_id"] or 0, row["n_turns"], row["n_logs"], row["text"].split("\n")[1]) for row in rows)
    assert said == [(0, 1, 1, "one<|im_end|>"), (0, 1, 1, "two<|im_end|>"), (0, 1, 1, "two<|im_end|>"), (1, 1, 1, "one<|im_end|>")]


def test_licence_phrases_and_notices(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.", "CC-BY cc by", "éCC BY", None, "", "All rights reserved. General Public License",
        "license apache the under", "Released under the MIT License.",
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {row["doc_id"]: row for row in found.collect()}
    assert [rows[i]["labels"] for i in range(8)] == ["apache", "cc-by", "", "", "", "gpl,reserved", "", "mit"]
    assert (rows[1]["n_words"], rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == (4, 2, 0, 2)
    assert (rows[3]["n_words"], rows[3]["first_word"], rows[3]["score"]) == (0, None, 0.0)


def test_benchmark_items_are_found_copied_and_paraphrased(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(30))) for i in range(12)] + [(99, None)]
    copied, changed = items[3][1], items[4][1].split()
    changed[2:20:3] = ["other"] * 6
    rows = [(i, prose(i, 300)) for i in range(20)] + [(50, f"{prose(50, 100)} {copied.upper()} {prose(51, 90)}"), (51, " ".join(changed)), (52, None), (53, "")]
    rows += [(54, " ".join(items[5][1].split()[:8]))]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == {(50, 3), (51, 4)}


def test_quality_counts_equal_plain_python(docs):
    for row in quality.measure(docs).collect():
        text = row["text"] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_repeat_words"] == len({j for i, window in enumerate(windows) if often[window] > 1 for j in range(i, i + 5)})


def test_cutoffs_need_enough_labels_and_keep_good_documents(spark):
    rows = [(i, prose(i, 40) + (" ### $$$ ###" * 4 if i % 5 == 0 else ""), "en") for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(1500)], "doc_id long, quality int")
    judged = {row["doc_id"]: row["kept"] for row in quality.judge_documents(table, labels).collect()}
    assert all(kept == (i % 5 != 0) for i, kept in judged.items())
    assert quality.learn_cutoffs(quality.measure(table), labels.where("doc_id < 50")).count() == 0


def test_languages_with_fewer_labels_get_cutoffs(spark):
    # Made-up texts: 1,000 good ones in English, 300 in Spanish and 20 in each of ten others; the bad ones are full of symbols.
    sizes = {"en": 1000, "es": 300} | {f"x{i}": 20 for i in range(10)}
    kinds = [(lang, good) for lang, n in sizes.items() for good in [1] * n + [0] * 10]
    rows = [(i, prose(i, 40) + ("" if good else " ##### $$$$$ ***** %%%%% &&&&&"), lang, good) for i, (lang, good) in enumerate(kinds)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    cutoffs = quality.learn_cutoffs(quality.measure(table.drop("quality")), table.select("doc_id", "quality"))
    assert {row["lang"] for row in cutoffs.where("symbol_share_cutoff is not null").collect()} == {"en", "es"}


def test_all_cutoffs_together_stay_under_the_risk(spark):
    # Made-up measures: each is high in another 1.5 % of the good documents, and in all bad ones.
    names = list(quality.CUTOFFS)
    rows = [(i, "en", False, i % 2, *[0.9 if i % 2 == 0 or i % 67 == k else 0.0 for k in range(len(names))]) for i in range(20_000)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, base_failed boolean, quality int, " + ", ".join(f"{name} double" for name in names))
    cutoffs = quality.learn_cutoffs(table.drop("quality"), table.select("doc_id", "quality"), risk=0.02)
    shares = quality.apply_cutoffs(table, cutoffs).groupBy("quality").agg(F.avg((~F.col("kept")).cast("int"))).collect()
    shares = {row[0]: row[1] for row in shares}
    assert shares[0] == 1.0
    assert shares[1] < 0.02


def test_exact_binomial_bound(spark):
    from math import comb

    cases = [(0, 100), (1, 400), (5, 1000)]
    found = spark.createDataFrame(cases, "k long, n long").select(quality.chance_of_so_few(F.col("k"), F.col("n"), 0.02)).collect()
    for (k, n), row in zip(cases, found, strict=True):
        assert row[0] == pytest.approx(sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)))


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    network = language_id.learn_languages(table.where("doc_id % 4 != 2"), per_language=80)
    held = language_id.identify(table.where("doc_id % 4 = 2"), network)
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !")], "doc_id long, text string")
    assert {(row["lang_pred"], row["score"]) for row in language_id.identify(odd, network).collect()} == {("und", 0.0)}


def test_languages_are_learnt_from_all_parts_of_a_text(spark, monkeypatch):
    monkeypatch.setattr(language_id, "train", lambda texts, labels: texts)
    table = spark.createDataFrame([(1, "a" * 6400 + "b" * 6400, "en"), (2, "short", "en")], "doc_id long, text string, lang string")
    long, short = language_id.learn_languages(table)
    assert set(long) == set(b"ab") and len(long) < 4100 and short == b"short"


def test_page_text_without_the_parts_around_it(spark):
    page = (
        "<html><head><title>no</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class=ad>Buy this now</div><article><h1>A title</h1><p>First &amp; <b>bold</b>\n text of the story goes on for a while."
        "<p>Second paragraph of the same story, which is also long.</article><footer>&copy; someone</footer></body></html>"
    )
    table = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    texts = {row["page_id"]: row["text"] for row in html_text.extract_main_text(table).collect()}
    assert texts[1].split("\n\n") == [
        "A title", "First & bold text of the story goes on for a while.", "Second paragraph of the same story, which is also long.",
    ]
    assert texts[2] == texts[3] == ""


def test_documents_with_missing_or_repeated_ids_are_cleaned(spark, scratch):
    item = prose(1, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    leaking = f"{prose(2, 40)} {item} {prose(3, 40)}"
    rows = [(None, leaking), (5, leaking), (5, prose(4, 60)), (7, prose(5, 60)), (7, prose(5, 60)), (None, prose(5, 60)), (None, prose(6, 60)), (None, None), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, table, scratch)
    assert Counter(map(tuple, clean.collect())) == Counter(rows[2:])
    single = corpus_pipeline.drop_near_duplicates(spark, clean, scratch)
    assert Counter(map(tuple, single.collect())) == Counter([rows[2], rows[3], *rows[6:]])


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert sharding.assign_shards(none, [1.0]).count() == 0
    assert near_duplicates.similar_documents(none).count() == 0
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert language_id.learn_languages(none) is None
    assert quality.judge_documents(none, none.selectExpr("doc_id", "1 as quality")).count() == 0
