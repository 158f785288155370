"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import new_work_dir, write_and_read

#: The bytes that count as white space in every word and line rule of this package.
SPACES = " \t\n\x0b\f\r"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The corpus table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of the shared state root and read back.

    The written table cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    return write_and_read(df, new_work_dir(df.sparkSession, purpose))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: T.StructType | str) -> DataFrame:
    """``df`` with each Arrow batch replaced by ``work(batch)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield work(batch)

    return df.mapInArrow(run, schema)
