"""Sharding of records by weighted rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import saved


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the draw for ``key``.

    Every shard draws ``-weight / ln(u)``, with ``u`` in (0, 1) hashed from the
    key's text and the shard's number, and the highest draw wins.  A shard gets
    keys in proportion to its weight.  A shard added at the end changes no other
    draw, so it takes keys only into itself.  NULL is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    text = F.coalesce(key.cast("string"), F.lit("\0null"))
    draws = [
        F.struct(
            (-F.lit(float(weight)) / F.log((F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + 0.5) / float(1 << 53))).alias("draw"),
            F.lit(-shard).alias("order"),
        )
        for shard, weight in enumerate(weights)
    ]
    return -F.array_max(F.array(*draws))["order"]


def number_rows(df: DataFrame, group: str, name: str) -> DataFrame:
    """``df`` with the column ``name``: a gapless number from 0 within each value of ``group``.

    The rows are written once.  A row's number is its rank among its group's rows
    in its own file plus the group's rows in earlier files, so no task sees more
    of a group than one file holds, whatever keys repeat.
    """
    rows = saved(df, "numbered").select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    earlier = Window.partitionBy(group).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_file").agg(F.count("*").alias("_rows")).select(
        group, "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")
    )
    rank = F.row_number().over(Window.partitionBy(group, "_file").orderBy("_row"))
    return (
        rows.withColumn("_rank", rank)
        .join(starts, [group, "_file"])
        .select(*df.columns, (F.col("_start") + F.col("_rank") - 1).alias(name))
    )


def assign_shards(docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """One row per row of ``docs`` with its shard and its slot in it.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``
    (of the UTF-8 bytes), ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``, the shard if one of ``added_weight`` were added.  A NULL text
    has no bytes.  Rows that repeat a ``doc_id`` share its shard and get slots of
    their own.  No rows give no rows; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).cast("int").alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, added_weight]).cast("int").alias("grown_shard"),
    )
    return number_rows(placed, "shard", "slot")
