"""Publishing working tables to the target layer, always matching columns by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_new_rows(target: DataFrame, working: DataFrame, key: str) -> DataFrame:
    """Target rows unchanged plus working rows whose key the target lacks."""
    cols = target.columns
    fresh = working.join(target.select(F.col(key).alias("_tk")), F.col(key) == F.col("_tk"), "left_anti")
    return target.unionByName(fresh.select(*cols))


def publish_upsert(target: DataFrame, working: DataFrame, key: str) -> DataFrame:
    """Every working row by key (overwriting matched target rows) plus target-only rows."""
    cols = target.columns
    kept = target.join(working.select(F.col(key).alias("_wk")), F.col(key) == F.col("_wk"), "left_anti")
    return working.select(*cols).unionByName(kept.select(*cols))
