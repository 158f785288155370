"""Headed comma-separated snapshot files: export, ingest and staging.

Exports write one folder per table with an upper-case header, empty fields
for NULL, ``yyyy-MM-dd HH:mm:ss`` timestamps and quotes only where a value
holds a comma, a quote or a line break (quotes are doubled).  Ingest reads a
folder with a declared schema: header names must match it, an empty field is
NULL, and integer columns may be written as whole decimals (``2.0``); a
fractional id such as ``7.5`` fails the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

# On read, an unquoted empty field (how NULL is written) is parsed as the
# parser's null marker and a quoted "" as an empty string.  The marker is a
# control character that never occurs in the data, so '' and NULL stay apart.
READ_NULL_MARKER = "\u0001"

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": READ_NULL_MARKER,
    "emptyValue": "",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def csv_header(columns: Sequence[str]) -> str:
    """The header line an export writes for ``columns``."""
    return ",".join(c.upper() for c in columns)


def csv_export(df: DataFrame, path: str, line_sep: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV, column names upper-cased."""
    out = df.select(*[F.col(c).alias(c.upper()) for c in df.columns])
    writer = out.write.mode("overwrite").options(**WRITE_OPTIONS)
    if line_sep:
        writer = writer.option("lineSep", line_sep)
    writer.csv(path)


def _is_integer(t: T.DataType) -> bool:
    return isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType,
               whole_number_columns: Sequence[str] | None = None) -> DataFrame:
    """Read a headed CSV folder with ``schema``.

    Integer columns (all of them, or ``whole_number_columns``) are read as
    decimals first, so ``2.0`` becomes 2; a value with a non-zero fraction
    raises an error that fails the job, so nothing is loaded from a bad file.
    So does an amount with more decimals than its column holds.
    Header names must match the schema (case-insensitive), and a value that
    does not parse fails the job (``FAILFAST``).
    """
    if whole_number_columns is None:
        whole_number_columns = [f.name for f in schema.fields if _is_integer(f.dataType)]
    wide = T.DecimalType(38, 18)
    read_schema = T.StructType([
        T.StructField(f.name, wide if f.name in whole_number_columns or isinstance(f.dataType, T.DecimalType) else f.dataType, True)
        for f in schema.fields])
    raw = spark.read.options(**READ_OPTIONS).schema(read_schema).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in whole_number_columns:
            bad = c.isNotNull() & (c != F.floor(c))
            c = F.when(bad, F.raise_error(F.concat(
                F.lit(f"fractional value in whole-number column {f.name}: "), c.cast("string")))
            ).otherwise(c).cast(f.dataType)
        elif isinstance(f.dataType, T.DecimalType):
            bad = c.isNotNull() & (c != c.cast(f.dataType))
            c = F.when(bad, F.raise_error(F.concat(
                F.lit(f"too many decimals in column {f.name}: "), c.cast("string")))
            ).otherwise(c.cast(f.dataType))
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders of ``root`` (a directory listing, not data)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def pair_folders(spark: SparkSession, root: str, tables: Sequence[str]) -> dict[str, str]:
    """Pair each table with the folder of the same name under ``root``.

    Pairing is by name, never by listing order; a missing folder is an error.
    """
    present = set(list_folders(spark, root))
    missing = [t for t in tables if t not in present]
    if missing:
        raise FileNotFoundError(f"no export folder for: {', '.join(missing)}")
    return {t: f"{root.rstrip('/')}/{t}" for t in tables}


def stage_reload(spark: SparkSession, folders: Mapping[str, str], schemas: Mapping[str, T.StructType],
                 staging_root: str, whole_number_columns: Mapping[str, Sequence[str]] | None = None
                 ) -> dict[str, str]:
    """Replace each staging table whole with its folder's rows.

    Every folder is read and validated before any staging table is
    replaced: a malformed value or header stops the load with nothing
    written.  The validated copies lie in a folder of this call, which is
    removed at the end.  Returns the staging location of each table.
    """
    frames = {}
    for table, folder in folders.items():
        cols = (whole_number_columns or {}).get(table)
        frames[table] = csv_ingest(spark, folder, schemas[table], cols)
    check = f"{staging_root.rstrip('/')}/_validated-{uuid.uuid4().hex[:12]}"
    out = {}
    try:
        for table, df in frames.items():
            df.write.parquet(f"{check}/{table}")
        for table in frames:
            staged = spark.read.schema(schemas[table]).parquet(f"{check}/{table}")
            target = f"{staging_root.rstrip('/')}/{table}"
            staged.write.mode("overwrite").parquet(target)
            out[table] = target
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(check)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return out


def null_cells(df: DataFrame) -> DataFrame:
    """Rows and NULL fields over all columns of a table, in one pass."""
    nulls = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in df.columns), F.lit(0))
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                  F.coalesce(F.sum(nulls), F.lit(0)).cast("long").alias("null_cells"))
