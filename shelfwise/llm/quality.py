"""Quality rules whose cutoffs are learnt with a bound on false rejection.

A rule looks at one measure or at all of them, and rejects a document if a measure is
over its cutoff.  The rule and its cutoffs are chosen on labelled documents, for each
language on its own.  They are eligible only if an exact binomial test shows that the
whole rule rejects fewer than a given share of good documents.  The cutoffs of a rule
are tested together from the highest down, to the first that fails, so that the test's
level is divided only among the rules and languages, and all choices hold together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import SPACES, let, saved

#: Measures that rules look at, and the cutoffs that are tried for each, as many for one as for another.
CUTOFFS = {
    "symbol_share": [0.02, 0.04, 0.06, 0.08, 0.1, 0.15, 0.2, 0.3],
    "capital_share": [0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8],
    "repeat_share": [0.02, 0.04, 0.06, 0.08, 0.1, 0.12, 0.15, 0.18],
    "duplicate_line_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7],
}
LEVELS = len(CUTOFFS["symbol_share"])
#: The rule that looks at every measure.
ALL = "all"
#: What the loss of one good document weighs against one bad document that is kept.
GOOD_WEIGHT = 20
WINDOW = 5


def repeated_words(words: Column) -> Column:
    """The number of words that stand in a window of five words found at least twice."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda x, j: F.coalesce((F.get(s, j - 1)["h"] == x["h"]) | (j < 0), F.lit(False)) | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(places, covered)).otherwise(F.lit(0))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) >= WINDOW, let(let(hashes, windows), repeated)).otherwise(F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and shares that the rules look at; a NULL text has no words.

    Columns of the same names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = {
        "n_words": let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )),
        "n_lines": let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
        )),
        "n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
        "n_capitals": F.char_length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
    }
    names = ["n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols", "n_capitals", "base_failed", *CUTOFFS]
    found = docs.drop(*names).withColumn("_found", F.struct(*[column.alias(name) for name, column in counts.items()]))
    flat = found.select(
        *[c for c in found.columns if c != "_found"], "_found.n_words.*", "_found.n_lines.*", "_found.n_symbols", "_found.n_capitals"
    )

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return flat.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
    })


def chance_of_so_few(rejected: Column, good: Column, risk: float) -> Column:
    """The exact probability of at most ``rejected`` of ``good`` documents if each is rejected with the chance ``risk``."""
    odds = math.log(risk / (1 - risk))

    def step(total: Column, i: Column) -> Column:
        term = total["term"] + F.log((good - i + 1) / i) + odds
        return F.struct(term.alias("term"), (total["sum"] + F.exp(term)).alias("sum"))

    none = good * math.log(1 - risk)
    start = F.struct(none.cast("double").alias("term"), F.exp(none).alias("sum"))
    sums = F.aggregate(F.sequence(F.lit(1).cast("long"), rejected), start, step)["sum"]
    return F.when(rejected > good * risk, F.lit(1.0)).when(rejected == 0, F.exp(none)).otherwise(sums)


def learn_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.02, level: float = 0.05) -> DataFrame:
    """One row per language with the cutoffs of the chosen rule, NULL for measures that it doesn't look at.

    With a probability of at least 1 - ``level``, the cutoffs of every language together
    reject less than ``risk`` of its good documents.  Among the eligible rules and
    cutoffs those win that reject most bad documents, where a good document weighs as
    much as ``GOOD_WEIGHT`` bad ones; of equals, the highest cutoffs.  A document that is
    labelled both good and bad counts as good.

    A language with so few good documents that no rule could pass is not tested
    and takes no part of the level.  That depends on their number alone, not on
    what the cutoffs reject, so the bound holds.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))

    def over(name: str) -> Column:
        """How many of the measure's cutoffs the document is over; if k, the first k of them reject it."""
        return F.size(F.filter(F.array(*map(F.lit, CUTOFFS[name])), lambda cutoff: cutoff < F.col(name)))

    passed = {name: over(name) for name in CUTOFFS}
    passed[ALL] = F.greatest(*passed.values())
    rules = [F.struct(F.lit(name).alias("rule"), count.alias("over")) for name, count in passed.items()]
    seen = measured.where("not base_failed").join(known, "doc_id").select("lang", "quality", F.explode(F.array(*rules)).alias("r"))
    counts = seen.groupBy("lang", "r.rule", "r.over").agg(
        F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad")
    )
    cells = counts.groupBy("lang", "rule").agg(F.collect_list(F.struct("over", "good", "bad")).alias("cells"), F.sum("good").alias("n_good"))

    def total(kind: str) -> Column:
        return F.aggregate("cells", F.lit(0).cast("long"), lambda n, c: n + c[kind]).alias(kind)

    # A few rows for each language: its rules, and those of languages with at least as many good documents.
    cells = cells.withColumn("tests", F.count("*").over(Window.partitionBy(F.lit(0)).orderBy(F.desc("n_good"))))
    can_pass = chance_of_so_few(F.lit(0).cast("long"), F.col("n_good"), risk) <= level / F.col("tests")
    cells = cells.withColumn("all_tests", F.max(F.when(can_pass, F.col("tests"))).over(Window.partitionBy(F.lit(0)))).where("tests <= all_tests")

    choices = cells.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    choices = choices.withColumn("cells", F.filter("cells", lambda c: c["over"] > F.col("place"))).select(
        "lang", "rule", "n_good", "all_tests", "place", total("good"), total("bad")
    )
    # Lower cutoffs reject no fewer good documents, so whatever passes here comes before the first failure.
    eligible = choices.where(chance_of_so_few(F.col("good"), F.col("n_good"), risk) <= level / F.col("all_tests"))
    gain = F.struct((F.col("bad") - GOOD_WEIGHT * F.col("good")).alias("gain"), "place", "rule")
    best = eligible.groupBy("lang").agg(F.max(gain).alias("best")).where("best.gain > 0")

    def cutoff(name: str) -> Column:
        chosen = F.get(F.array(*map(F.lit, CUTOFFS[name])), F.col("best.place"))
        return F.when(F.col("best.rule").isin(name, ALL), chosen).alias(f"{name}_cutoff")

    return best.select("lang", *map(cutoff, CUTOFFS))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: false if the document fails the base rules or is over a cutoff of its language.

    The cutoffs are one row per language, which is small for any corpus.
    """
    named = cutoffs.withColumnRenamed("lang", "_lang")
    over = [F.coalesce(F.col(name) > F.col(f"{name}_cutoff"), F.lit(False)) for name in CUTOFFS]
    rejected = F.col("base_failed")
    for rule in over:
        rejected = rejected | rule
    joined = measured.drop("kept").join(F.broadcast(named), measured["lang"].eqNullSafe(named["_lang"]), "left")
    return joined.withColumn("kept", ~rejected).drop(*named.columns)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with their measures and ``kept``; every row of ``docs`` is returned once.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) for some documents.
    With too few labels no cutoff is eligible, and only the base rules reject: fewer
    than ten words, or over a fifth of the words in repeated windows of five.
    Measuring costs far more than writing, so the measured documents are written once.
    """
    measured = saved(measure(docs), "measured")
    return apply_cutoffs(measured, learn_cutoffs(measured, labels))


def judge_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """As ``judge_documents``, without the texts, which are not written."""
    measured = saved(measure(docs.select("doc_id", "lang", "text")).drop("text"), "measured")
    return apply_cutoffs(measured, learn_cutoffs(measured, labels))
