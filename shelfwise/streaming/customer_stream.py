"""Customer change events from a stream of full snapshots.

A snapshot may arrive in any number of files and micro-batches.  Each batch's
rows are stored under its number, so a replayed batch rewrites the same files.
The events of every snapshot date that a batch touches, and of later dates, are
then computed anew from all rows stored for them, and replace the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.scalars import any_differs
from shelfwise.model import CUSTOMER
from shelfwise.session import empty_frame, finished_tables

ATTRIBUTES = [s for s, _ in CUSTOMER.attributes]
CUSTOMER_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(a, T.StringType()) for a in ATTRIBUTES]
    + [T.StructField("snapshot_date", T.DateType())])
EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("change_type", T.StringType())])


def customer_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(CUSTOMER_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(landing))


def snapshot_events(previous: DataFrame | None, seen: DataFrame | None, current: DataFrame) -> DataFrame:
    """Events of ``current`` against the previous snapshot and all ids seen before."""
    cur = current.select("id", *ATTRIBUTES)
    if previous is None:
        # The first snapshot has nothing to compare with and emits nothing.
        return cur.select("id", F.lit("new").alias("change_type")).filter(F.lit(False))
    prev = previous.select(F.col("id").alias("_pid"), *[F.col(a).alias(f"_p_{a}") for a in ATTRIBUTES])
    seen_ids = seen.select(F.col("id").alias("_sid")).withColumn("_was_seen", F.lit(True))
    j = cur.join(prev, cur["id"] == prev["_pid"], "full_outer").join(
        seen_ids, F.coalesce(F.col("id"), F.col("_pid")) == F.col("_sid"), "left")
    kind = (
        F.when(F.col("id").isNull(), F.lit("deleted"))
        .when(F.col("_pid").isNull() & F.col("_was_seen").isNull(), F.lit("new"))
        .when(F.col("_pid").isNull(), F.lit("returned"))
        .when(any_differs([(F.col(f"_p_{a}"), F.col(a)) for a in ATTRIBUTES]), F.lit("changed")))
    return j.select(F.coalesce(F.col("id"), F.col("_pid")).alias("id"), kind.alias("change_type")) \
        .filter(F.col("change_type").isNotNull())


def customer_changes_handler(spark: SparkSession, out_root: str) -> Callable[[DataFrame, int], None]:
    """Keep the change events of every snapshot date up to date as its rows arrive."""
    stored, events = f"{out_root}/rows", f"{out_root}/events"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.filter(F.col("snapshot_date").isNotNull()).write.mode("overwrite") \
            .partitionBy("snapshot_date").parquet(f"{stored}/batch={batch_id}")
        rows = spark.read.schema(CUSTOMER_SCHEMA).parquet(stored)
        # One row per snapshot date reaches the driver.
        dates = sorted((r["snapshot_date"], r["touched"]) for r in rows.groupBy("snapshot_date").agg(
            F.max(F.col("batch") == batch_id).alias("touched")).collect())
        first = min((d for d, touched in dates if touched), default=None)
        previous = None
        for d, _ in dates:
            if first is not None and d >= first:
                before = rows.filter(F.col("snapshot_date") == F.lit(previous)) if previous else None
                seen = rows.filter(F.col("snapshot_date") < F.lit(d)).select("id").distinct()
                snapshot_events(before, seen, rows.filter(F.col("snapshot_date") == F.lit(d))) \
                    .write.mode("overwrite").parquet(f"{events}/snapshot_date={d.isoformat()}")
            previous = d
    return handle


def all_events(spark: SparkSession, out_root: str) -> DataFrame:
    """Every event emitted so far: id, snapshot_date, change_type."""
    events = f"{out_root}/events"
    names = finished_tables(spark, events)
    if not names:
        return empty_frame(spark, T.StructType([
            T.StructField("id", T.LongType()), T.StructField("snapshot_date", T.DateType()),
            T.StructField("change_type", T.StringType())]))
    paths = [f"{events}/{name}" for name in names]
    return spark.read.option("basePath", events).parquet(*paths).select(
        "id", F.col("snapshot_date").cast("date"), "change_type")
