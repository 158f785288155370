"""The corpus operators applied to whole corpus tables.

Every function takes a session and the folder that holds the tables, and
returns one row per document, page or conversation unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import byte_pairs, conversations, decontamination, html_text, language_id, language_model, license_scan, near_duplicates, quality, repeated_lines, sharding, token_alignment, word_runs
from shelfwise.llm.common import read


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to 16 equal shards by their ``doc_id``."""
    placed = sharding.assign_shards(read(spark, folder, "documents"), [1.0] * 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_pairs.token_digests(read(spark, folder, "documents"), ranks)


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked where their sets of three-word shingles share 85 % of their union."""
    return near_duplicates.similar_documents(read(spark, folder, "documents"), width=3, percent=85)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a digest of the text that is left without repeated lines."""
    left = repeated_lines.drop_repeated_lines(read(spark, folder, "documents"), min_chars=40, min_docs=5)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The longest logs of all conversations, rendered as chat text."""
    return conversations.format_conversations(read(spark, folder, "conversations"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = quality.judge_counts(read(spark, folder, "documents"), read(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(read(spark, folder, "documents").select("doc_id", "text")).drop("text")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item of which it holds a copy or a paraphrase."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; the rest is marked ``held_out``."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def digest_word_runs(docs: DataFrame) -> DataFrame:
    """Of every row of ``docs``: how many periodic runs its text has, the longest one, and digests of all runs and of the collapsed text.

    Among runs of one length the first one counts, then the one of the smallest period.
    """
    found = word_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("back"), (-run["period"]).alias("short"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.short")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.short")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under an n-gram model learnt from six sevenths of them; the rest is marked ``held_out``."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = language_model.score_texts(read(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("trains")))
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE vocabulary and of a sentence-piece model meet in every document."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokenizers(read(spark, folder, "documents"), *paths)
