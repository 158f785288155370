"""Slowly changing dimension maintenance.

Each operator takes the current rows of one dimension, the source snapshot and
the run's ``as_of`` time and returns the next state of the table as a
DataFrame.  Nothing is updated in place: the caller writes the result to a new
location.

Conventions:

* A snapshot is first *resolved* (:func:`resolve_snapshot`): business columns
  are renamed to warehouse names, and the parent id is turned into the
  parent's highest key.  A row whose non-NULL parent id resolves to nothing is
  *held back*: it is neither inserted nor changed, but its id still counts as
  present, so its open row is not closed.
* Attributes and parent ids compare exactly and NULL-safely.  The parent is
  compared by id (the id owning the stored key), so a parent that merely
  gained a new version never makes its children look changed.
* Type 2 rows are closed by setting ``open_close_cd`` to ``'N'`` and
  ``row_updt_tms`` to ``as_of``; earlier closed rows are never restamped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.scalars import any_differs, load_timestamp
from shelfwise.model import CLOSED, OPEN, DimensionSpec
from shelfwise.operators.keys import assign_surrogate_keys, latest_keys

PARENT_ID = "_parent_id"
HELD = "_held"


def conform_snapshot(snapshot: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rename source columns to warehouse names; the parent id becomes ``_parent_id``."""
    cols = [F.col("id").cast("long").alias(spec.id)]
    if spec.parent_source_id:
        cols.append(F.col(spec.parent_source_id).cast("long").alias(PARENT_ID))
    cols += [F.col(s).cast("string").alias(w) for s, w in spec.attributes]
    return snapshot.select(*cols)


def resolve_snapshot(snapshot: DataFrame, spec: DimensionSpec,
                     parent: DataFrame | None = None,
                     parent_spec: DimensionSpec | None = None) -> DataFrame:
    """Conform the snapshot and resolve its parent ids to the parent's highest keys.

    Adds ``spec.parent_key`` (NULL for a NULL parent id) and ``_held``: true
    when a non-NULL parent id names no row of the parent dimension.
    """
    conformed = conform_snapshot(snapshot, spec)
    if not spec.parent_key:
        return conformed.withColumn(HELD, F.lit(False))
    keys = latest_keys(parent, parent_spec, id_alias="_pid", key_alias=spec.parent_key)
    resolved = conformed.join(keys, conformed[PARENT_ID] == keys["_pid"], "left").drop("_pid")
    held = F.col(PARENT_ID).isNotNull() & F.col(spec.parent_key).isNull()
    return resolved.withColumn(HELD, held)


def _with_parent_id(rows: DataFrame, spec: DimensionSpec, parent: DataFrame | None,
                    parent_spec: DimensionSpec | None, alias: str) -> DataFrame:
    """Add the id that owns each row's stored parent key (NULL for a NULL key)."""
    if not spec.parent_key:
        return rows
    owners = parent.select(F.col(parent_spec.key).alias("_okey"), F.col(parent_spec.id).alias(alias))
    return rows.join(owners, rows[spec.parent_key] == owners["_okey"], "left").drop("_okey")


def _tracked_pairs(spec: DimensionSpec, cur_prefix: str = "", new_prefix: str = "_s_") -> list[tuple]:
    pairs = [(F.col(f"{cur_prefix}{a}"), F.col(f"{new_prefix}{a}")) for a in spec.attribute_columns]
    if spec.parent_key:
        pairs.insert(0, (F.col("_cur_parent_id"), F.col(f"{new_prefix}{PARENT_ID}")))
    return pairs


def _snapshot_side(resolved: DataFrame, spec: DimensionSpec) -> DataFrame:
    cols = [spec.id] + ([PARENT_ID, spec.parent_key] if spec.parent_key else []) + spec.attribute_columns
    return resolved.select(
        F.col(spec.id).alias("_s_id"),
        *[F.col(c).alias(f"_s_{c}") for c in cols if c != spec.id],
        F.col(HELD).alias("_s_held"),
    )


def _new_rows(joined: DataFrame, spec: DimensionSpec, as_of) -> DataFrame:
    """Warehouse rows (without key) built from the snapshot side of a join."""
    t = load_timestamp(as_of)
    cols = [F.col("_s_id").alias(spec.id)]
    if spec.parent_key:
        cols.append(F.col(f"_s_{spec.parent_key}").alias(spec.parent_key))
    cols += [F.col(f"_s_{a}").alias(a) for a in spec.attribute_columns]
    cols += [F.lit(OPEN).alias("open_close_cd"), t.alias("row_insrt_tms"), t.alias("row_updt_tms")]
    return joined.select(*cols, "_is_new_version")


def _keyed(rows: DataFrame, spec: DimensionSpec, start_after: int) -> DataFrame:
    keyed = assign_surrogate_keys(rows, spec.id, spec.key, start_after, "_is_new_version")
    return keyed.select(*spec.columns)


def _ever_held(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    return dim.select(F.col(spec.id).alias("_had_id")).distinct().withColumn("_had", F.lit(True))


def sync_type2(dim: DataFrame, resolved: DataFrame, spec: DimensionSpec, as_of, start_after: int,
               parent: DataFrame | None = None, parent_spec: DimensionSpec | None = None) -> DataFrame:
    """One whole type 2 load: new members, new versions, soft deletes, returns.

    * an id in the snapshot with no open row gets one (a returning id gets a
      new version next to its closed history);
    * an id whose open row differs has it closed and gets a new open row;
    * an open row whose id is absent from the snapshot is closed.

    Only open rows and the snapshot are shuffled on the id; closed history
    passes through untouched.
    """
    t = load_timestamp(as_of)
    open_rows = _with_parent_id(dim.filter(F.col("open_close_cd") == OPEN), spec, parent, parent_spec,
                                "_cur_parent_id")
    snap = _snapshot_side(resolved, spec)
    j = open_rows.join(snap, open_rows[spec.id] == snap["_s_id"], "full_outer")
    has_open = F.col(spec.key).isNotNull()
    in_snap = F.col("_s_id").isNotNull()
    usable = in_snap & ~F.col("_s_held")
    changed = has_open & usable & any_differs(_tracked_pairs(spec))
    close = has_open & (~in_snap | changed)

    kept = j.filter(has_open).select(
        *[c for c in spec.columns if c not in ("open_close_cd", "row_updt_tms")],
        F.when(close, F.lit(CLOSED)).otherwise(F.col("open_close_cd")).alias("open_close_cd"),
        F.when(close, t).otherwise(F.col("row_updt_tms")).alias("row_updt_tms"),
    ).select(*spec.columns)

    fresh = j.filter(usable & (~has_open | changed)).withColumn("_changed", has_open)
    fresh = fresh.join(_ever_held(dim.filter(F.col("open_close_cd") != OPEN), spec),
                       F.col("_s_id") == F.col("_had_id"), "left")
    fresh = fresh.withColumn("_is_new_version", F.col("_changed") | F.coalesce(F.col("_had"), F.lit(False)))
    added = _keyed(_new_rows(fresh, spec, as_of), spec, start_after)

    history = dim.filter(F.col("open_close_cd") != OPEN).select(*spec.columns)
    return history.unionByName(kept).unionByName(added)


def sync_type1(dim: DataFrame, resolved: DataFrame, spec: DimensionSpec, as_of, start_after: int,
               parent: DataFrame | None = None, parent_spec: DimensionSpec | None = None) -> DataFrame:
    """One whole type 1 load: insert new members, overwrite changed ones in place.

    Members missing from the snapshot stay as they are, open.  An overwrite
    takes every tracked attribute and the parent key from the snapshot and
    sets ``row_updt_tms``; key, flag and insert time stay.
    """
    return _type1(dim, resolved, spec, as_of, start_after, parent, parent_spec, insert=True)


def scd1_overwrite(dim: DataFrame, resolved: DataFrame, spec: DimensionSpec, as_of,
                   parent: DataFrame | None = None, parent_spec: DimensionSpec | None = None) -> DataFrame:
    """Overwrite changed members present on both sides; new and absent ids untouched."""
    return _type1(dim, resolved, spec, as_of, 0, parent, parent_spec, insert=False)


def _type1(dim, resolved, spec, as_of, start_after, parent, parent_spec, insert: bool) -> DataFrame:
    t = load_timestamp(as_of)
    cur = _with_parent_id(dim, spec, parent, parent_spec, "_cur_parent_id")
    snap = _snapshot_side(resolved, spec)
    j = cur.join(snap, cur[spec.id] == snap["_s_id"], "left" if not insert else "full_outer")
    has_row = F.col(spec.key).isNotNull()
    usable = F.col("_s_id").isNotNull() & ~F.coalesce(F.col("_s_held"), F.lit(False))
    changed = has_row & usable & any_differs(_tracked_pairs(spec))

    def pick(c):
        return F.when(changed, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)

    cols = [F.col(spec.key), F.col(spec.id)]
    if spec.parent_key:
        cols.append(pick(spec.parent_key))
    cols += [pick(a) for a in spec.attribute_columns]
    cols += [F.col("open_close_cd"), F.col("row_insrt_tms"),
             F.when(changed, t).otherwise(F.col("row_updt_tms")).alias("row_updt_tms")]
    updated = j.filter(has_row).select(*cols)
    if not insert:
        return updated
    fresh = j.filter(~has_row & usable).withColumn("_is_new_version", F.lit(False))
    return updated.unionByName(_keyed(_new_rows(fresh, spec, as_of), spec, start_after))


def insert_new_members(dim: DataFrame, resolved: DataFrame, spec: DimensionSpec, as_of,
                       start_after: int) -> DataFrame:
    """Insert ids the dimension has never held (open or closed) as open rows.

    Every existing row is kept unchanged; ids with only closed rows are not
    inserted.
    """
    snap = _snapshot_side(resolved, spec).filter(~F.col("_s_held"))
    known = dim.select(F.col(spec.id).alias("_known"))
    fresh = snap.join(known, snap["_s_id"] == known["_known"], "left_anti") \
        .withColumn("_is_new_version", F.lit(False))
    added = _keyed(_new_rows(fresh, spec, as_of), spec, start_after)
    return dim.select(*spec.columns).unionByName(added)


def scd2_version(dim: DataFrame, resolved: DataFrame, spec: DimensionSpec, as_of, start_after: int,
                 parent: DataFrame | None = None, parent_spec: DimensionSpec | None = None) -> DataFrame:
    """Close each changed open version and open a new one, for ids on both sides."""
    t = load_timestamp(as_of)
    open_rows = _with_parent_id(dim.filter(F.col("open_close_cd") == OPEN), spec, parent, parent_spec,
                                "_cur_parent_id")
    snap = _snapshot_side(resolved, spec).filter(~F.col("_s_held"))
    j = open_rows.join(snap, open_rows[spec.id] == snap["_s_id"], "left")
    changed = F.col("_s_id").isNotNull() & any_differs(_tracked_pairs(spec))
    kept = j.select(
        *[c for c in spec.columns if c not in ("open_close_cd", "row_updt_tms")],
        F.when(changed, F.lit(CLOSED)).otherwise(F.col("open_close_cd")).alias("open_close_cd"),
        F.when(changed, t).otherwise(F.col("row_updt_tms")).alias("row_updt_tms"),
    ).select(*spec.columns)
    fresh = j.filter(changed).withColumn("_is_new_version", F.lit(True))
    added = _keyed(_new_rows(fresh, spec, as_of), spec, start_after)
    history = dim.filter(F.col("open_close_cd") != OPEN).select(*spec.columns)
    return history.unionByName(kept).unionByName(added)


def soft_delete(dim: DataFrame, present_ids: DataFrame, spec: DimensionSpec, as_of) -> DataFrame:
    """Close open rows whose id is not in ``present_ids`` (a one-column frame of ids).

    Rows are never removed and rows already closed keep their times.  An
    empty snapshot closes every open row.
    """
    t = load_timestamp(as_of)
    present = present_ids.select(F.col(present_ids.columns[0]).alias("_pid")).distinct() \
        .withColumn("_present", F.lit(True))
    open_rows = dim.filter(F.col("open_close_cd") == OPEN)
    j = open_rows.join(present, open_rows[spec.id] == present["_pid"], "left")
    gone = F.col("_present").isNull()
    kept = j.select(
        *[c for c in spec.columns if c not in ("open_close_cd", "row_updt_tms")],
        F.when(gone, F.lit(CLOSED)).otherwise(F.col("open_close_cd")).alias("open_close_cd"),
        F.when(gone, t).otherwise(F.col("row_updt_tms")).alias("row_updt_tms"),
    ).select(*spec.columns)
    return dim.filter(F.col("open_close_cd") != OPEN).select(*spec.columns).unionByName(kept)


def keys_needed(dim: DataFrame, resolved: DataFrame, spec: DimensionSpec, start_after: int,
                parent: DataFrame | None = None, parent_spec: DimensionSpec | None = None) -> DataFrame:
    """The (id, is_new_version, key) of every row a type 2 load would insert."""
    open_rows = _with_parent_id(dim.filter(F.col("open_close_cd") == OPEN), spec, parent, parent_spec,
                                "_cur_parent_id")
    snap = _snapshot_side(resolved, spec).filter(~F.col("_s_held"))
    j = snap.join(open_rows, open_rows[spec.id] == snap["_s_id"], "left")
    has_open = F.col(spec.key).isNotNull()
    need = j.filter(~has_open | any_differs(_tracked_pairs(spec))).withColumn("_changed", has_open)
    need = need.join(_ever_held(dim.filter(F.col("open_close_cd") != OPEN), spec),
                     F.col("_s_id") == F.col("_had_id"), "left")
    need = need.select(
        F.col("_s_id").alias(spec.id),
        (F.col("_changed") | F.coalesce(F.col("_had"), F.lit(False))).alias("is_new_version"))
    return assign_surrogate_keys(need, spec.id, spec.key, start_after, "is_new_version")
