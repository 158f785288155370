"""The documents of a corpus made ready for training, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage
before it kept, and returns the documents that stay, with the columns of
``documents``; the last one returns their token ids.  Between stages the
documents are written, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import byte_pairs, decontamination, near_duplicates, quality, repeated_lines
from shelfwise.llm.common import read, saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    return quality.judge_documents(docs, read(spark, folder, "labels")).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without long lines that many documents repeat; ``n_chars`` counts what is left."""
    left = repeated_lines.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        counted = F.when(F.col("n_dropped") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", counted)
    return left.select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row in ``_row``, as ``doc_id`` may be missing or repeated.

    The rows are written with their numbers, which would otherwise change when a
    task is run again.
    """
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def without_rows(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """``rows`` without those whose ``_row`` stands in ``removed``.

    One bit for each row marks what is removed.  These marks are small enough to be
    sent to every task for any corpus, so no text is shuffled.
    """
    marks = removed.groupBy(F.bitmap_bucket_number("_row").alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_row")).alias("_marks"))
    marked = rows.join(F.broadcast(marks), F.bitmap_bucket_number(rows["_row"]) == marks["_part"], "left")
    place = F.bitmap_bit_position("_row")
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return marked.where(F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 0, F.lit(True))).select(*rows.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With one document of each group of near duplicates: the one with the smallest ``doc_id``."""
    rows = numbered(docs)
    found = near_duplicates.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = saved(found.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.groupBy("component_id").agg(first.alias("_row"))
    removed = groups.select("_row").join(kept, "_row", "left_anti")
    return without_rows(rows, removed).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    rows = numbered(docs)
    leaks = saved(decontamination.find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), read(spark, folder, "benchmark")), "leaks")
    return without_rows(rows, leaks.select(F.col("doc_id").alias("_row"))).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids``; a document whose ids don't give its text back fails the stage."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.encode_documents(docs.select("doc_id", "text"), ranks)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    checked = F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("token ids do not decode to the text")).cast("binary"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), checked.alias("ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the table ``documents`` of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
