"""Candidates by rare shingles: no similar pair is lost, and texts from one template don't meet."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from shelfwise.llm import near_duplicates


def test_all_similar_pairs_are_candidates(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(160):  # made-up texts of many lengths, cut from one another and changed in a few places
        words = base[(i % 4) * 90:][: rng.choice([3, 8, 9, 10, 40, 44, 48, 100, 110, 118])]
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            words[rng.randrange(len(words))] = f"x{rng.randrange(30)}"
        texts.append((i, " ".join(words)))
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    placed = rows.select(F.col("doc_id").alias("doc"), F.col("doc_id").alias("own"), F.lit(True).alias("apart"))
    found = {tuple(r) for r in near_duplicates.rare_shingle_pairs(placed, rows, 1, 80).collect()}
    sets = {i: set(text.split()) for i, text in texts}
    similar = {(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(similar) > 100 and similar <= found


def test_texts_from_one_template_do_not_meet(spark):
    # 60 shingles each: the rare ones are a text's own, all others are shared by all texts.
    def meetings(own):
        starts = spark.range(50).select(F.col("id").alias("doc"), F.lit(60).cast("long").alias("n"), F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(12)), lambda p: F.when(p < own, F.col("id") * 100 + p).otherwise(-p))).alias("place", "shingle"))
        sized = near_duplicates.with_partner_sizes(starts, 80)
        other = sized.select("shingle", F.col("size").alias("partner"), F.col("partner").alias("size"), F.col("doc").alias("other"))
        return sized.join(other, ["shingle", "size", "partner"]).where("doc != other").count()

    assert meetings(own=8) == 0  # they share 52 of 68
    assert meetings(own=6) > 0  # they share 54 of 66


def test_only_shingles_that_can_meet_are_joined(spark):
    # Ten shingles a text: 1 is in the texts 1 and 2, 2 in two texts of one component, 3 in two that are not compared.
    shared = {1: [1], 2: [1], 3: [2], 4: [2], 5: [3], 6: [3]}
    own = {4: 3}
    rows = [(doc, own.get(doc, doc), doc < 5, shingle) for doc in shared for shingle in shared[doc] + [100 * doc + i for i in range(9)]]
    starts = near_duplicates.rare_starts(spark.createDataFrame(rows, "doc long, own long, apart boolean, shingle long"), 0)
    assert sorted((r["doc"], r["n"], r["place"], r["shingle"]) for r in starts.collect()) == [(1, 10, 9, 1), (2, 10, 9, 1)]
