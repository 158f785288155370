"""The stages of the corpus pipeline remove documents without shuffling the texts of the others."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_many_removed_rows_are_found_without_a_shuffle_of_the_texts(spark):
    # Numbers as Spark gives them to the rows of three tasks, around the limits of bytes and of parts.
    numbers = [(task << 33) + i for task in range(3) for i in (0, 1, 7, 8, 9, 32767, 32768, 32769, 70000)]
    rows = spark.createDataFrame([(n, f"text {n}") for n in numbers], "_row long, text string")
    gone = numbers[::2] + numbers[:1]
    removed = spark.createDataFrame([(n,) for n in gone], "_row long")
    left = corpus_pipeline.without_rows(rows, removed)
    assert sorted(r["_row"] for r in left.collect()) == sorted(set(numbers) - set(gone))
    nothing = corpus_pipeline.without_rows(rows, removed.where("_row < 0"))
    assert sorted(map(tuple, nothing.collect())) == sorted(map(tuple, rows.collect()))


def test_near_duplicates_are_dropped_without_a_shuffle_of_the_texts(spark, scratch):
    words = F.concat_ws(" ", *[F.concat(F.lit(f"w{i}x"), F.floor(F.col("id") / 2)) for i in range(12)])
    docs = spark.range(40).select(F.col("id").alias("doc_id"), words.alias("text"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if many documents were removed
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 40, 2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above_the_texts = plan.split("FileScan")[0]
    assert "BroadcastHashJoin" in above_the_texts and "Exchange hashpartitioning" not in above_the_texts
