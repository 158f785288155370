"""Small relational building blocks that the warehouse operators are made of.

Each is a plain DataFrame expression: renaming and casting, audit stamps,
open-row filters, conditional updates, semi and anti joins, distinct keys and
by-name appends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.scalars import load_timestamp
from shelfwise.model import OPEN


def conform_columns(df: DataFrame, mapping: Mapping[str, str], schema: T.StructType) -> DataFrame:
    """Rename source columns to warehouse names (``mapping``: source -> target) and
    cast them to the types of ``schema``, in the schema's column order."""
    by_target = {t: s for s, t in mapping.items()}
    return df.select(*[F.col(by_target.get(f.name, f.name)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def stamp_audit(df: DataFrame, as_of) -> DataFrame:
    """Mark new rows open, with insert and update time both ``as_of``."""
    t = load_timestamp(as_of)
    return df.withColumn("open_close_cd", F.lit(OPEN)).withColumn("row_insrt_tms", t) \
        .withColumn("row_updt_tms", t)


def current_rows(dim: DataFrame) -> DataFrame:
    """The open versions of a dimension."""
    return dim.filter(F.col("open_close_cd") == OPEN)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE``: rows matching ``condition`` take the assigned
    values, every other row is kept as it is."""
    return df.select(*[
        F.when(condition, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in df.columns])


def semi_join(df: DataFrame, other: DataFrame, on: str, other_on: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value appears in ``other`` (``IN (SELECT ...)``)."""
    right = other.select(F.col(other_on or on).alias("_semi_key"))
    return df.join(right, df[on] == right["_semi_key"], "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: str, other_on: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value has no match in ``other``; NULL never matches."""
    right = other.select(F.col(other_on or on).alias("_anti_key"))
    return df.join(right, df[on] == right["_anti_key"], "left_anti")


def new_keys_only(df: DataFrame, key: str, existing: DataFrame, existing_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``existing[existing_key]``.

    For a small ``df`` against a large ``existing`` table: the large side is
    first narrowed by a semi join onto ``df``'s keys (which the planner can
    broadcast into the large scan), and ``df`` is then anti-joined with that
    small result.  The large table is shuffled only if ``df``'s keys exceed the
    broadcast threshold.
    """
    keys = df.select(F.col(key).alias("_new_key"))
    hits = existing.select(F.col(existing_key).alias("_hit_key")).join(
        keys, F.col("_hit_key") == F.col("_new_key"), "left_semi")
    return df.join(hits, df[key] == hits["_hit_key"], "left_anti")


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``SELECT DISTINCT`` over the given columns."""
    return df.select(*columns).distinct()


def align_by_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with exactly ``columns``, in that order, matched by name."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the rows to write: {', '.join(missing)}")
    return df.select(*columns)


def append_rows(df: DataFrame, path: str, columns: Sequence[str] | None = None,
                partition_by: Sequence[str] = ()) -> None:
    """``INSERT INTO ... SELECT``: append rows to the table at ``path``, columns by name."""
    out = align_by_name(df, columns) if columns else df
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Save a query as a re-evaluated temporary view, or as a frozen table at ``path``.

    A view is re-planned on every use; a table is computed once and read back,
    which also cuts the lineage.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if not path:
            raise ValueError("a frozen table needs a path")
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)
    raise ValueError(f"unknown kind {kind!r}")
