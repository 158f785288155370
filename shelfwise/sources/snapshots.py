"""Reading the operational extracts: dimension snapshots and the sales batches.

Dimension tables carry one full snapshot per ``snapshot_date``.  The sales
table arrives as nightly extract batches (``extracted_at``), in which a sale may
be sent twice, re-sent later or re-sent with source-side edits.  The sales
source "as of" a date is every row extracted before the next day, one row per
sale id in the form in which it was first sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.scalars import load_timestamp
from shelfwise.model import SALES_SOURCE_COLUMNS, DimensionSpec


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One source table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """Midnight of a date, or the timestamp itself, without a time zone."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.combine(as_date(value), dt.time())


def snapshot_rows(snapshots: DataFrame, date) -> DataFrame:
    """Rows of one snapshot, without ``snapshot_date``.

    Rows are taken as they are: a repeated id, even as an identical copy, is
    a key violation that the load's audit reports and stops on.
    """
    d = as_date(date)
    return snapshots.filter(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date")


def dimension_snapshot(snapshots: DataFrame, spec: DimensionSpec, date) -> DataFrame:
    """The source shape of ``spec`` on ``date``: id, parent id and attributes."""
    return snapshot_rows(snapshots, date).select(*spec.source_columns)


def extracted_before(purchases: DataFrame, date) -> DataFrame:
    """All extract rows that had arrived by the end of ``date`` (repeats kept)."""
    limit = as_timestamp(as_date(date) + dt.timedelta(days=1))
    return purchases.filter(F.col("extracted_at") < load_timestamp(limit))


def first_sent(purchases: DataFrame) -> DataFrame:
    """One row per sale id: the earliest-extracted row, with its time and copies.

    Rows sharing the earliest ``extracted_at`` should be identical copies; if
    they are not, the smallest row (column by column, NULL first) is taken, so
    the choice never depends on partitioning.  The smallest row is found by sorting,
    and copies rarely lie in one part of a file.  So rows are dealt out by ``id`` first:
    small parts are then sorted in memory, instead of whole parts of the files.
    """
    values = [c for c in SALES_SOURCE_COLUMNS if c != "id"]
    first = F.min(F.struct("extracted_at", *values))
    return (
        purchases.select("id", "extracted_at", *values).repartition("id").groupBy("id")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select("id", *[F.col(f"_first.{c}").alias(c) for c in values],
                F.col("_first.extracted_at").alias("first_extracted_at"), "copies")
    )


def sales_source(purchases: DataFrame, date) -> DataFrame:
    """The source sales table as it stood on ``date``: one first-sent row per id."""
    return first_sent(extracted_before(purchases, date)).drop("copies")
