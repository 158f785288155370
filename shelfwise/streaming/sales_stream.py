"""Streaming loads from the nightly sales extract.

The extract arrives as files of purchases rows in ``extracted_at`` order.
Every job keeps a sales table of the ids it has accepted, as each id's
first-sent row, and folds each micro-batch into its outputs through
``foreachBatch``:

* within a batch, each id's earliest-extracted row is its candidate;
* ids already in the sales table (from earlier batches) are dropped;
* everything a batch writes goes to locations named by the batch id and is
  written with overwrite, so a batch that Spark replays after a stop or a
  lost executor rewrites exactly the same files.  Running totals are
  versioned by batch id, and each version is built from the previous one.

Progress lives in the query's checkpoint; restarting the job resumes from
the last committed batch and the final tables are the same as for an
uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.scalars import year_month_key
from shelfwise.model import SALES_SOURCE_SCHEMA
from shelfwise.operators.relational import new_keys_only
from shelfwise.session import empty_frame, path_exists
from shelfwise.sources.snapshots import first_sent

PURCHASES_SCHEMA = T.StructType(SALES_SOURCE_SCHEMA.fields + [T.StructField("extracted_at", T.TimestampNTZType())])
SALES_SCHEMA = T.StructType(SALES_SOURCE_SCHEMA.fields + [T.StructField("first_extracted_at", T.TimestampNTZType())])
SALES_COLUMNS = SALES_SCHEMA.names
ON_TIME_HOURS = 48


def purchases_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The extract files under ``landing`` as a stream, oldest files first."""
    return (spark.readStream.schema(PURCHASES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def _batches(spark: SparkSession, root: str) -> list[int]:
    """Finished batch ids written under ``root`` (a directory listing)."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if s.isDirectory() and name.startswith("batch_id=") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    ids = [b for b in _batches(spark, root) if before is None or b < before]
    if not ids:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*[f"{root}/batch_id={b}" for b in ids])


def accept_new_sales(spark: SparkSession, batch: DataFrame, batch_id: int, sales_root: str) -> DataFrame:
    """Write the batch's sales whose id no earlier batch accepted; return them.

    Copies within the batch collapse to the earliest-extracted row; copies
    and edits of ids accepted earlier add nothing.
    """
    candidates = first_sent(batch).drop("copies")
    earlier = _read_batches(spark, sales_root, SALES_SCHEMA, before=batch_id)
    fresh = new_keys_only(candidates, "id", earlier, "id").select(*SALES_COLUMNS)
    path = f"{sales_root}/batch_id={batch_id}"
    fresh.write.mode("overwrite").parquet(path)
    return spark.read.schema(SALES_SCHEMA).parquet(path)


def fold_totals(spark: SparkSession, totals_root: str, batch_id: int, delta: DataFrame,
                keys: list[str], measures: dict[str, str]) -> None:
    """Write version ``batch_id`` of a totals table: the previous version plus ``delta``.

    ``measures`` maps each measure column to its type; sums skip NULLs, so a
    group whose values are all NULL stays NULL.
    """
    schema = delta.schema
    prior = [b for b in _batches(spark, totals_root) if b < batch_id]
    if prior:
        base = spark.read.schema(schema).parquet(f"{totals_root}/batch_id={prior[-1]}")
    else:
        base = empty_frame(spark, schema)
    merged = base.unionByName(delta).groupBy(*keys).agg(
        *[F.sum(m).cast(t).alias(m) for m, t in measures.items()])
    merged.write.mode("overwrite").parquet(f"{totals_root}/batch_id={batch_id}")


MONTHLY_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()), T.StructField("month_ky", T.IntegerType()),
    T.StructField("sales", T.LongType()), T.StructField("total_qty", T.LongType()),
    T.StructField("total_amt", T.DecimalType(30, 2)), T.StructField("total_dscnt", T.DecimalType(30, 2))])
DAILY_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()), T.StructField("sale_date", T.DateType()),
    T.StructField("on_time_sales", T.LongType()), T.StructField("on_time_amt", T.DecimalType(30, 2)),
    T.StructField("late_sales", T.LongType())])


def latest_totals(spark: SparkSession, totals_root: str, schema: T.StructType) -> DataFrame:
    """The newest finished version of a totals table (empty before the first batch)."""
    ids = _batches(spark, totals_root)
    if not ids:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(f"{totals_root}/batch_id={ids[-1]}")


def all_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return _read_batches(spark, root, schema)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available now through ``handler`` and stop."""
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return q


def append_sales_handler(spark: SparkSession, out_root: str) -> Callable[[DataFrame, int], None]:
    """Append each sale id once, in its earliest-extracted form, to ``out_root/sales``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        accept_new_sales(spark, batch, batch_id, f"{out_root}/sales")
    return handle


def monthly_sales_handler(spark: SparkSession, out_root: str) -> Callable[[DataFrame, int], None]:
    """Keep monthly totals per store, late sales updating the month they belong to."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = accept_new_sales(spark, batch, batch_id, f"{out_root}/sales")
        delta = fresh.groupBy("store_id", year_month_key("transaction_time").alias("month_ky")).agg(
            F.count(F.lit(1)).cast("long").alias("sales"), F.sum("quantity").cast("long").alias("total_qty"),
            F.sum("amount").cast("decimal(30,2)").alias("total_amt"),
            F.sum("discount").cast("decimal(30,2)").alias("total_dscnt"))
        fold_totals(spark, f"{out_root}/monthly", batch_id, delta, ["store_id", "month_ky"],
                    {"sales": "bigint", "total_qty": "bigint", "total_amt": "decimal(30,2)",
                     "total_dscnt": "decimal(30,2)"})
    return handle


def daily_store_sales_handler(spark: SparkSession, out_root: str,
                              on_time_hours: int = ON_TIME_HOURS) -> Callable[[DataFrame, int], None]:
    """Daily on-time sales per store; later arrivals go to a side table and are only counted."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = accept_new_sales(spark, batch, batch_id, f"{out_root}/sales")
        limit = F.col("transaction_time") + F.expr(f"interval {on_time_hours} hours")
        on_time = F.col("first_extracted_at") <= limit
        fresh.filter(~on_time).write.mode("overwrite").parquet(f"{out_root}/late/batch_id={batch_id}")
        delta = fresh.groupBy("store_id", F.to_date("transaction_time").alias("sale_date")).agg(
            F.count_if(on_time).cast("long").alias("on_time_sales"),
            F.coalesce(F.sum(F.when(on_time, F.col("amount"))), F.lit(0)).cast("decimal(30,2)").alias("on_time_amt"),
            F.count_if(~on_time).cast("long").alias("late_sales"))
        fold_totals(spark, f"{out_root}/daily", batch_id, delta, ["store_id", "sale_date"],
                    {"on_time_sales": "bigint", "on_time_amt": "decimal(30,2)", "late_sales": "bigint"})
    return handle
