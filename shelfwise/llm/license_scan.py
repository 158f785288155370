"""Licence notices found with a positional index of rare words.

The index holds, for each known notice, its rarest words by document frequency
and their places in it.  A text's places of these words propose where a notice
would start.  At each proposed start the other indexed words must stand where
the notice has them, and its key phrase must stand there word for word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import let

#: Label, notice and key phrase.  Several notices may share a label.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("gpl", "licensed under the gnu general public license version", "general public license"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license", "general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software for any purpose"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by", "creative commons attribution 4 0 international license", "creative commons attribution"),
]
#: Phrases that are counted wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Indexed words of each notice, and how many of them have to agree.
INDEXED, AGREEING = 4, 3
#: Characters between words: ASCII other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaced_words(text: Column) -> Column:
    """The words of ``text`` with one space between them."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), BETWEEN, " "))


def word_frequencies(docs: DataFrame) -> tuple[int, dict[str, int]]:
    """The number of documents, and of those that hold each word of the notices.

    Only as many numbers come to the driver as the notices have words.
    """
    vocabulary = sorted({word for _, notice, _ in NOTICES for word in notice.split()})
    words = F.split(F.translate(spaced_words(F.col("text")), CAPITALS, SMALL), " ")
    held = docs.select(F.explode(F.array_append(F.array_intersect(words, F.array(*map(F.lit, vocabulary))), F.lit(""))).alias("word"))
    counts = {row["word"]: row["n"] for row in held.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return counts.pop("", 0), counts


def rarest_words(docs: int, frequencies: dict[str, int]) -> list[list[tuple[str, int, float]]]:
    """For each notice its rarest words with their first place and their inverse document frequency."""
    index = []
    for _, notice, _ in NOTICES:
        words = notice.split()
        weights = {word: math.log((docs + 1) / (frequencies.get(word, 0) + 0.5)) for word in words}
        rare = sorted(weights, key=lambda word: (-weights[word], word))[:INDEXED]
        index.append([(word, words.index(word), max(weights[word], 1e-6)) for word in rare])
    return index


def _words(phrase: str) -> Column:
    return F.array(*map(F.lit, phrase.split()))


def _phrase_starts(words: Column, phrase: str) -> Column:
    parts = phrase.split()

    def stands(word: Column, i: Column) -> Column:
        found = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return F.when(found, i)

    return F.filter(F.transform(words, stands), lambda i: i.isNotNull())


def _notices_at(words: Column, index: list[list[tuple[str, int, float]]]) -> Column:
    """``label`` and ``share`` for each place where a notice of the index is verified."""
    postings = F.array(*[
        F.struct(F.lit(word).alias("word"), F.lit(n).alias("notice"), F.lit(place).alias("place"))
        for n, rare in enumerate(index) for word, place, _ in rare
    ])
    notices = F.array(*[
        F.struct(
            F.lit(label).alias("label"), _words(key).alias("key"), F.lit(len(notice[: f" {notice} ".index(f" {key} ")].split())).alias("key_place"),
            F.array(*[F.struct(F.lit(word).alias("word"), F.lit(place).alias("place"), F.lit(weight / sum(w for *_, w in rare)).alias("weight")) for word, place, weight in rare]).alias("rare"),
        )
        for (label, notice, key), rare in zip(NOTICES, index, strict=True)
    ])
    indexed = F.array(*map(F.lit, sorted({word for rare in index for word, *_ in rare})))
    places = F.filter(
        F.transform(words, lambda word, i: F.when(F.array_contains(indexed, word), F.struct(word.alias("word"), i.alias("i")))),
        lambda place: place.isNotNull(),
    )

    def proposals(place: Column) -> Column:
        same = F.filter(postings, lambda p: p["word"] == place["word"])
        return F.transform(same, lambda p: F.struct(p["notice"].alias("notice"), (place["i"] - p["place"]).alias("start")))

    def checked(proposal: Column) -> Column:
        def against(notice: Column) -> Column:
            agreeing = F.filter(notice["rare"], lambda r: F.coalesce(F.get(words, proposal["start"] + r["place"]) == r["word"], F.lit(False)))
            first = proposal["start"] + notice["key_place"] + 1
            phrase = F.when(first > 0, F.slice(words, F.greatest(first, F.lit(1)), F.size(notice["key"])) == notice["key"])
            share = F.aggregate(agreeing, F.lit(0.0), lambda total, r: total + r["weight"])
            enough = F.size(agreeing) >= F.least(F.lit(AGREEING), F.size(notice["rare"]))
            return F.when(enough & phrase, F.struct(notice["label"].alias("label"), F.least(share, F.lit(1.0)).alias("share")))

        return let(F.get(notices, proposal["notice"]), against)

    return F.filter(F.transform(F.array_distinct(F.flatten(F.transform(places, proposals))), checked), lambda found: found.isNotNull())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with what its texts say about licences.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often the words of
    a base phrase stand side by side, and the first and last word where one starts,
    from 0, or NULL; ``base_labels`` and ``labels``: the labels of these phrases, and
    with those of the notices found, sorted and comma-joined; ``score``: the
    weighted share of indexed words that agree in the best notice, 0 without one.
    A NULL or empty text has no words.  Columns of these names are replaced.
    """
    index = rarest_words(*word_frequencies(docs))
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    spaced = docs.drop(*names, "_spaced").withColumn("_spaced", spaced_words(F.col("text")))

    def results(words: Column) -> Column:
        base = F.array(*[F.struct(F.lit(label).alias("label"), _phrase_starts(words, phrase).alias("starts")) for phrase, label in PHRASES.items()])

        def summed(base: Column) -> Column:
            starts = F.flatten(base["starts"])
            labels = F.filter(base, lambda found: F.size(found["starts"]) > 0)["label"]
            return let(_notices_at(words, index), lambda notices: F.struct(
                F.size(starts).cast("long").alias("n_base"),
                F.array_min(starts).cast("long").alias("first_word"),
                F.array_max(starts).cast("long").alias("last_word"),
                F.array_join(F.array_sort(labels), ",").alias("base_labels"),
                F.array_join(F.array_sort(F.array_distinct(F.concat(labels, notices["label"]))), ",").alias("labels"),
                F.coalesce(F.array_max(notices["share"]), F.lit(0.0)).alias("score"),
            ))

        return let(base, summed)

    # Most texts hold no key phrase at all; a plain search tells before their words are looked at.
    phrases = sorted({*PHRASES, *(key for *_, key in NOTICES)})
    mentions = F.col("_spaced").rlike("(?i)" + "|".join(phrases))
    none = F.struct(
        F.lit(0).cast("long").alias("n_base"), F.lit(None).cast("long").alias("first_word"), F.lit(None).cast("long").alias("last_word"),
        F.lit("").alias("base_labels"), F.lit("").alias("labels"), F.lit(0.0).alias("score"),
    )
    words = F.split(F.translate("_spaced", CAPITALS, SMALL), " ")
    spaces = F.octet_length("_spaced") - F.octet_length(F.replace(F.col("_spaced"), F.lit(" "), F.lit("")))
    return (
        spaced.withColumn("n_words", F.when(F.col("_spaced") == "", 0).otherwise(spaces + 1).cast("long"))
        .withColumn("_found", F.when(mentions, let(words, results)).otherwise(none))
        .select(*[c for c in spaced.columns if c != "_spaced"], "n_words", "_found.*")
    )
