"""Constraint audits of source snapshots.

Parquet tables do not enforce keys, references or NOT NULL, so the declared
constraints become queries that return their violations.  Every check is a
distributed aggregation or anti join; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import empty_frame
from shelfwise.model import (
    CUSTOMER_TEXT_WIDTH, DESCRIPTION_WIDTH, DIMENSIONS, MONEY_LIMIT, SALES_SOURCE_COLUMNS,
)

# Declared references between source tables: (child, column, parent).
FOREIGN_KEYS = (
    ("regions", "country_id", "countries"),
    ("stores", "region_id", "regions"),
    ("subcategories", "category_id", "categories"),
    ("products", "subcategory_id", "subcategories"),
    ("sales", "store_id", "stores"),
    ("sales", "product_id", "products"),
    ("sales", "customer_id", "customers"),
)

# Source tables in load order, and their columns.
SOURCE_TABLES = tuple(d.source for d in DIMENSIONS) + ("sales",)
SOURCE_COLUMNS = {**{d.source: tuple(d.source_columns) for d in DIMENSIONS},
                  "sales": tuple(SALES_SOURCE_COLUMNS)}

# Columns that must be filled besides each table's id.
REQUIRED = {"sales": ("store_id", "product_id")}


def text_limits(table: str) -> dict[str, int]:
    """Warehouse widths of the text columns of one source table."""
    if table == "customers":
        return {c: CUSTOMER_TEXT_WIDTH for c in SOURCE_COLUMNS[table][1:]}
    if table == "sales":
        return {}
    return {c: DESCRIPTION_WIDTH for c in SOURCE_COLUMNS[table] if c.endswith("_desc")}


def money_columns(table: str) -> tuple[str, ...]:
    return ("amount", "discount") if table == "sales" else ()


def check_primary_key(df: DataFrame, table_name: str, id_col: str = "id") -> DataFrame:
    """Ids that are NULL or occur on more than one row, with their row counts."""
    return (
        df.groupBy(F.col(id_col).alias("id_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("id_value").isNull() | (F.col("rows") > 1))
        .select(F.lit(table_name).alias("table_name"), "id_value", "rows")
    )


def check_foreign_key(child: DataFrame, child_table: str, child_col: str, parent: DataFrame,
                      parent_col: str = "id") -> DataFrame:
    """Distinct non-NULL references with no parent row, and how many child rows hold each.

    The child is pre-aggregated by reference value before the anti join, so a
    hot value (one store with a large share of sales) becomes one row.
    """
    refs = child.filter(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("missing_id")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    ids = parent.select(F.col(parent_col).alias("_pid"))
    return refs.join(ids, refs["missing_id"] == ids["_pid"], "left_anti").select(
        F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"),
        "missing_id", "rows")


def check_not_null(df: DataFrame, table_name: str, required: Sequence[str]) -> DataFrame:
    """NULL counts of every column in one pass, flagged where a column must be filled.

    An empty string is not NULL.
    """
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)")
    req = F.col("column_name").isin(list(required))
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("null_rows").cast("long").alias("null_rows"),
        req.alias("required"), (req & (F.col("null_rows") > 0)).alias("violation"))


def check_value_fits(df: DataFrame, table_name: str, limits: Mapping[str, int],
                     money: Sequence[str] = (), id_col: str = "id") -> DataFrame:
    """Values that fit the source types but not the narrower warehouse columns.

    Text longer than its width (in characters, spaces included) reports its
    length; money whose absolute value reaches ``MONEY_LIMIT`` does not fit
    DECIMAL(10,2) and reports a NULL length.  NULLs always fit.  One row per
    (column, id).
    """
    parts = []
    for c, n in limits.items():
        parts.append(df.filter(F.length(F.col(c)) > n).select(
            F.lit(c).alias("column_name"), F.col(id_col).alias("id_value"),
            F.length(F.col(c)).cast("int").alias("value_length")))
    for c in money:
        parts.append(df.filter(F.abs(F.col(c)) >= MONEY_LIMIT).select(
            F.lit(c).alias("column_name"), F.col(id_col).alias("id_value"),
            F.lit(None).cast("int").alias("value_length")))
    if not parts:
        return empty_frame(df.sparkSession, T.StructType([
            T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
            T.StructField("id_value", T.LongType()), T.StructField("value_length", T.IntegerType())]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().select(F.lit(table_name).alias("table_name"), "column_name", "id_value",
                                 "value_length")


def audit(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Every violation of one snapshot's sources, one row per violation.

    check is 'primary_key', 'foreign_key', 'not_null', 'too_long' or
    'too_large'; ``count`` is the number of rows involved.
    """
    out = []
    for t in SOURCE_TABLES:
        out.append(check_primary_key(sources[t], t).select(
            F.lit("primary_key").alias("check"), "table_name", F.lit("id").alias("column_name"),
            "id_value", F.col("rows").alias("count")))
    for child, col, parent in FOREIGN_KEYS:
        out.append(check_foreign_key(sources[child], child, col, sources[parent]).select(
            F.lit("foreign_key").alias("check"), F.col("child_table").alias("table_name"),
            F.col("child_column").alias("column_name"), F.col("missing_id").alias("id_value"),
            F.col("rows").alias("count")))
    for t, cols in REQUIRED.items():
        nn = check_not_null(sources[t].select(*cols), t, cols)
        out.append(nn.filter("violation").select(
            F.lit("not_null").alias("check"), "table_name", "column_name",
            F.lit(None).cast("long").alias("id_value"), F.col("null_rows").alias("count")))
    for t in SOURCE_TABLES:
        df = sources[t]
        for c, n in text_limits(t).items():
            out.append(df.filter(F.length(F.col(c)) > n).groupBy(F.col("id").alias("id_value")).agg(
                F.count(F.lit(1)).alias("count")).select(
                F.lit("too_long").alias("check"), F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"), "id_value", "count"))
        for c in money_columns(t):
            out.append(df.filter(F.abs(F.col(c)) >= MONEY_LIMIT).groupBy(F.col("id").alias("id_value")).agg(
                F.count(F.lit(1)).alias("count")).select(
                F.lit("too_large").alias("check"), F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"), "id_value", "count"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


class AuditFailed(RuntimeError):
    """Raised when a snapshot violates a key or a required column."""


def gate(sources: Mapping[str, DataFrame], tables: Sequence[str] | None = None) -> None:
    """Stop a load when a source breaks its key or leaves a required column NULL.

    ``tables`` limits the check to some of the sources (all by default).
    """
    names = [t for t in SOURCE_TABLES if (tables is None or t in tables) and t in sources]
    blocking = []
    for t in names:
        blocking.append(check_primary_key(sources[t], t).select("table_name"))
    for t, cols in REQUIRED.items():
        if t not in names:
            continue
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        blocking.append(sources[t].filter(cond).select(F.lit(t).alias("table_name")))
    combined = blocking[0]
    for b in blocking[1:]:
        combined = combined.unionByName(b)
    if not combined.isEmpty():
        bad = sorted({r["table_name"] for r in combined.distinct().collect()})
        raise AuditFailed(f"snapshot violates keys or required columns in: {', '.join(bad)}")
