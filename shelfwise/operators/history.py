"""Point-in-time lookups: facts joined to the dimension version in effect when they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfwise.model import OPEN, DimensionSpec


def version_histories(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """For each surrogate key: the id that owns it, and all versions of that id, oldest first.

    A member has at most one version for each run, so its history is a short array.
    """
    valid_to = F.when(F.col("open_close_cd") != OPEN, F.col("row_updt_tms"))
    version = F.struct(F.col("row_insrt_tms").alias("valid_from"), valid_to.alias("valid_to"),
                       F.col(spec.key).alias("version_ky"), *spec.attribute_columns)
    members = dim.groupBy(spec.id).agg(F.sort_array(F.collect_list(version)).alias("versions"),
                                       F.collect_list(spec.key).alias("_keys"))
    return members.select(F.explode("_keys").alias(spec.key), spec.id, "versions")


def facts_with_version(facts: DataFrame, dim: DataFrame, spec: DimensionSpec, time: str = "transaction_time",
                       counted: Observation | None = None) -> DataFrame:
    """``facts`` with the version of their member that was in effect at ``time``.

    Adds the member's id, ``version_ky``, its attributes, ``valid_from`` (inclusive) and
    ``valid_to`` (exclusive, NULL while open), and ``version_state``: ``in_effect``;
    ``not_yet`` before the first version; ``gap`` where none was in effect later;
    ``anonymous`` without a member; ``no_time`` without a time.  ``counted`` receives the
    number of ``not_yet`` facts once the result is computed.

    Each fact meets one row that holds its member's whole history, so this is a plain
    join by key: a frequent member can be split by the planner, and no pairs of facts
    and versions are formed.  Facts without a member are spread by a made-up negative key.
    """
    histories = version_histories(dim, spec).withColumnRenamed(spec.key, "_owner")
    spread = -1 - F.pmod(F.xxhash64(*facts.columns), F.lit(1 << 40))
    joined = facts.withColumn("_key", F.coalesce(F.col(spec.key), spread)).join(
        histories, F.col("_key") == F.col("_owner"), "left")
    at = F.col(time)
    current = F.filter("versions", lambda v: (v["valid_from"] <= at) & (v["valid_to"].isNull() | (at < v["valid_to"])))
    found = joined.withColumn("_version", F.get(current, F.lit(0)))
    state = (
        F.when(F.col(spec.key).isNull(), "anonymous").when(at.isNull(), "no_time")
        .when(F.col("_version").isNotNull(), "in_effect")
        .when(at < F.get("versions", F.lit(0))["valid_from"], "not_yet").otherwise("gap"))
    out = found.select(*facts.columns, state.alias("version_state"), spec.id,
                       *[F.col(f"_version.{c}").alias(c) for c in ("version_ky", *spec.attribute_columns, "valid_from", "valid_to")])
    if counted is not None:
        out = out.observe(counted, F.count_if(F.col("version_state") == "not_yet").alias("not_yet"))
    return out
