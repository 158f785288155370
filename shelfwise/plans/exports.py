"""Snapshot export to CSV and staging from CSV.

``extract_snapshot`` writes the eight source tables as they stood on one
snapshot date, one CSV folder per table; ``stage_snapshot`` loads such an
export into the staging tables, pairing folders with tables by name and
rejecting malformed values before anything is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.model import DIMENSIONS, SALES_SOURCE_COLUMNS, SALES_SOURCE_SCHEMA
from shelfwise.sources.csv_files import (
    csv_export, csv_header, csv_ingest, null_cells, pair_folders, stage_reload,
)
from shelfwise.sources.snapshots import extracted_before, read_table, snapshot_rows

SOURCE_TABLES = tuple(d.source for d in DIMENSIONS) + ("sales",)
SALES_ID_COLUMNS = ("id", "store_id", "product_id", "customer_id")


def source_schema(table: str) -> T.StructType:
    """Declared schema of a source table: ids BIGINT, text STRING, money DECIMAL(20,2)."""
    if table == "sales":
        return SALES_SOURCE_SCHEMA
    spec = next(d for d in DIMENSIONS if d.source == table)
    fields = [T.StructField("id", T.LongType())]
    if spec.parent_source_id:
        fields.append(T.StructField(spec.parent_source_id, T.LongType()))
    fields += [T.StructField(s, T.StringType()) for s, _ in spec.attributes]
    return T.StructType(fields)


def source_tables(spark: SparkSession, base_dir: str, date) -> dict[str, DataFrame]:
    """The eight source tables on ``date``: dimension rows of that snapshot, and
    every sales row extracted by the end of that day, repeats included."""
    out = {}
    for spec in DIMENSIONS:
        rows = snapshot_rows(read_table(spark, base_dir, spec.source), date)
        out[spec.source] = rows.select(*[F.col(f.name).cast(f.dataType) for f in source_schema(spec.source)])
    sales = extracted_before(read_table(spark, base_dir, "purchases"), date)
    out["sales"] = sales.select(*SALES_SOURCE_COLUMNS)
    return out


def extract_snapshot(spark: SparkSession, tables: dict[str, DataFrame], export_root: str) -> DataFrame:
    """Write each table to ``<export_root>/<table>`` as CSV, replacing the last export.

    Returns table_name, header and rows_written, the rows counted by reading
    each folder back with the table's schema.
    """
    rows = []
    for name in SOURCE_TABLES:
        df = tables[name]
        path = f"{export_root.rstrip('/')}/{name}"
        csv_export(df, path)
        back = csv_ingest(spark, path, source_schema(name))
        rows.append(back.agg(F.count(F.lit(1)).cast("long").alias("rows_written")).select(
            F.lit(name).alias("table_name"), F.lit(csv_header(df.columns)).alias("header"), "rows_written"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def stage_snapshot(spark: SparkSession, export_root: str, staging_root: str) -> DataFrame:
    """Load an export's folders into the staging tables and report each table.

    Sales ids may be written as whole decimals; any fractional id, header
    mismatch or unparseable value fails the load before a table is replaced.
    Returns table_name, rows and null_cells of each staged table.
    """
    folders = pair_folders(spark, export_root, SOURCE_TABLES)
    schemas = {t: source_schema(t) for t in SOURCE_TABLES}
    staged = stage_reload(spark, folders, schemas, staging_root, {"sales": SALES_ID_COLUMNS})
    parts = []
    for t in SOURCE_TABLES:
        df = spark.read.schema(schemas[t]).parquet(staged[t])
        parts.append(null_cells(df).select(F.lit(t).alias("table_name"), "rows", "null_cells"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
