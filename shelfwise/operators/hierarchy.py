"""Keeping hierarchy references current.

Children store their parent's surrogate key.  When a parent gains a new
version its highest key changes, so every child row (open or closed) is
re-pointed from the stale key, through the id that owns it, to that id's
highest key.  Audit columns of the children are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.model import DimensionSpec
from shelfwise.operators.keys import latest_keys


def key_map(parent: DataFrame, parent_spec: DimensionSpec) -> DataFrame:
    """Every parent key with its owning id and that id's highest key."""
    newest = latest_keys(parent, parent_spec, id_alias="_mid", key_alias="new_ky")
    owners = parent.select(F.col(parent_spec.key).alias("old_ky"), F.col(parent_spec.id).alias("_oid"))
    return owners.join(newest, owners["_oid"] == newest["_mid"], "inner") \
        .select("old_ky", F.col("_oid").alias("parent_id"), "new_ky")


def key_remap(child: DataFrame, child_spec: DimensionSpec, parent: DataFrame,
              parent_spec: DimensionSpec) -> DataFrame:
    """Distinct stale parent keys held by ``child`` with the key replacing each.

    Columns: old_ky, parent_id (the id owning old_ky) and new_ky.  Keys that
    are already current and NULL keys are not listed.
    """
    held = child.select(F.col(child_spec.parent_key).alias("_held_ky")) \
        .filter(F.col("_held_ky").isNotNull()).distinct()
    m = key_map(parent, parent_spec)
    return held.join(m, held["_held_ky"] == m["old_ky"], "inner") \
        .filter(F.col("old_ky") != F.col("new_ky")) \
        .select("old_ky", "parent_id", "new_ky")


def rekey_children(child: DataFrame, child_spec: DimensionSpec, parent: DataFrame,
                   parent_spec: DimensionSpec, with_parent_id: bool = False) -> DataFrame:
    """Point every child row at the highest key of its parent's id.

    A NULL parent key stays NULL; a key that names no parent row is kept as
    it is.  With ``with_parent_id`` the owning id is added as ``parent_id``.
    """
    m = key_map(parent, parent_spec)
    j = child.join(m, child[child_spec.parent_key] == m["old_ky"], "left")
    cols = []
    for c in child_spec.columns:
        if c == child_spec.parent_key:
            cols.append(F.coalesce(F.col("new_ky"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    if with_parent_id:
        cols.append(F.col("parent_id"))
    return j.select(*cols)
