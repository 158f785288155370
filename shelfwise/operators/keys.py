"""Surrogate keys: fresh keys for new members and versions, and id resolution.

Keys are dense and canonical: the rows needing a key in one run are numbered
after the largest existing key, new members first and new versions second,
each in id order.  The numbering never depends on partitioning, so a rerun of
the same run gives the same keys.

A global ``row_number()`` would pull every row into one task.  Instead the
ids are cut into fixed-width ranges ("buckets"), and these into wider groups.  The
counts give each group, and each bucket in its group, a starting offset, and rows are
numbered inside their own bucket.  Unique 64-bit ids, however sparse, fill at most
``BUCKET_WIDTH`` rows of a bucket, as many buckets of a group, and twice as many groups,
so no task ever has to see one row for every id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.model import DimensionSpec

BUCKET_WIDTH = 1 << 21


def max_key(dim: DataFrame, key: str) -> int:
    """The largest key held by a table, 0 when it is empty."""
    row = dim.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def _before(order) -> Column:
    """The sum of all earlier counts."""
    return F.coalesce(F.sum("_kn").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def assign_surrogate_keys(
    rows: DataFrame,
    id_col: str,
    key_col: str,
    start_after: int | Column,
    version_flag: str | None = None,
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Add ``key_col`` numbering ``rows`` densely after ``start_after``.

    Order: rows with a false ``version_flag`` (new members) before true ones
    (new versions), each by ascending ``id_col``.  Ids must be unique among
    ``rows`` (one new row per id and run).  ``start_after`` may be a number or
    a scalar column such as ``dim.select(max(key)).scalar()``, which Spark
    evaluates inside the same job.
    """
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    flag = F.coalesce(F.col(version_flag).cast("int"), F.lit(0)) if version_flag else F.lit(0)
    bucketed = rows.withColumn("_kflag", flag).withColumn(
        "_kbkt", F.floor(F.col(id_col) / F.lit(bucket_width)).cast("long"))
    counts = bucketed.groupBy("_kflag", "_kbkt").agg(F.count(F.lit(1)).alias("_kn")).withColumn(
        "_kgrp", F.floor(F.col("_kbkt") / F.lit(bucket_width)).cast("long"))
    groups = counts.groupBy("_kflag", "_kgrp").agg(F.sum("_kn").alias("_kn"))
    group_offsets = groups.select("_kflag", "_kgrp", _before(Window.orderBy("_kflag", "_kgrp")).alias("_kbase"))
    in_group = _before(Window.partitionBy("_kflag", "_kgrp").orderBy("_kbkt"))
    offsets = counts.select("_kflag", "_kgrp", "_kbkt", in_group.alias("_koff")).join(
        group_offsets, ["_kflag", "_kgrp"]).select("_kflag", "_kbkt", (F.col("_kbase") + F.col("_koff")).alias("_koff"))
    within = Window.partitionBy("_kflag", "_kbkt").orderBy(id_col)
    return (
        bucketed.join(offsets, ["_kflag", "_kbkt"], "inner")
        .withColumn(key_col, (start + F.col("_koff") + F.row_number().over(within)).cast("long"))
        .drop("_kflag", "_kbkt", "_koff")
    )


def latest_keys(dim: DataFrame, spec: DimensionSpec, id_alias: str | None = None,
                key_alias: str | None = None) -> DataFrame:
    """The highest key of every id: its open version, or the last version of a
    deleted member.  This is what an id resolves to."""
    return dim.groupBy(spec.id).agg(F.max(spec.key).alias(key_alias or spec.key)) \
        .withColumnRenamed(spec.id, id_alias or spec.id)
