"""Takes over a sales fact whose key columns hold source ids instead of dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.model import CUSTOMER, FACT_COLUMNS, PRODUCT, STORE, DimensionSpec
from shelfwise.plans.warehouse import in_parallel, write_sales
from shelfwise.session import path_exists

#: The references of a sale, in the order in which a missing one is named.
REFERENCES = (STORE, PRODUCT, CUSTOMER)
MISSING = "missing"


def _with_key_at(sales: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Replace the ids in ``spec.key`` by the key that each had at the sale's insert time.

    That is the highest key whose row was inserted by then, or else the id's lowest.
    Each id brings all its keys in one short array, so a sale meets one row.  ``_lost``
    tells whether an id has no key.  Sales without an id are spread by a made-up key.
    """
    version = F.struct(F.col(spec.key).alias("key"), F.col("row_insrt_tms").alias("since"))
    owners = dim.filter(F.col(spec.id).isNotNull()).groupBy(F.struct(F.lit(0).alias("none"), F.col(spec.id).alias("id")).alias("_owner")) \
        .agg(F.sort_array(F.collect_list(version)).alias("_keys"))
    spread = F.when(F.col(spec.key).isNull(), F.xxhash64("sls_id")).otherwise(F.lit(0))
    reference = F.struct(F.when(F.col(spec.key).isNull(), 1 + F.pmod(spread, F.lit(1 << 20))).otherwise(0).cast("int").alias("none"),
                         F.coalesce(F.col(spec.key), F.lit(0)).alias("id"))
    joined = sales.withColumn("_ref", reference).join(owners, F.col("_ref") == F.col("_owner"), "left")
    by_then = F.filter("_keys", lambda v: v["since"] <= F.col("row_insrt_tms"))
    key = F.coalesce(F.array_max(by_then), F.get("_keys", F.lit(0)))["key"]
    lost = F.col(spec.key).isNotNull() & F.col("_keys").isNull()
    return joined.withColumn("_lost", F.when(F.col("_lost").isNull() & lost, F.lit(spec.name)).otherwise(F.col("_lost"))) \
        .withColumn(f"_{spec.key}", key).drop("_ref", "_owner", "_keys")


def migrate_sales(legacy: DataFrame, dims: dict[str, DataFrame], folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``legacy`` with its true keys to ``folder``; return the migrated sales and those set aside.

    ``legacy`` has the columns of the fact, with ids in its key columns.  A sale with an
    id that no dimension row owns is set aside as it is, with ``missing`` naming the
    first such reference.  NULL references stay NULL, and so do all other columns.
    Ids and keys may share values, so a migrated fact can't be told from a legacy one by
    its rows: tables that are already complete in ``folder`` are returned unchanged.
    """
    spark = legacy.sparkSession
    paths = {"sales": f"{folder}/sales", "set_aside": f"{folder}/set_aside"}
    sales = legacy.select(*FACT_COLUMNS).withColumn("_lost", F.lit(None).cast("string"))
    for spec in REFERENCES:
        sales = _with_key_at(sales, dims[spec.name], spec)
    keys = {spec.key: F.col(f"_{spec.key}").alias(spec.key) for spec in REFERENCES}
    good = sales.filter("_lost IS NULL").select(*[keys.get(c, F.col(c)) for c in FACT_COLUMNS])
    rest = sales.filter("_lost IS NOT NULL").select(*FACT_COLUMNS, F.col("_lost").alias(MISSING))
    tasks = []
    if not path_exists(spark, f"{paths['sales']}/_SUCCESS"):
        tasks.append(lambda: write_sales(good, paths["sales"]))
    if not path_exists(spark, f"{paths['set_aside']}/_SUCCESS"):
        tasks.append(lambda: rest.write.mode("overwrite").parquet(paths["set_aside"]))
    if tasks:
        in_parallel(*tasks)
    migrated = spark.read.schema(good.schema).option("recursiveFileLookup", "true").parquet(paths["sales"])
    return migrated, spark.read.schema(rest.schema).parquet(paths["set_aside"])


def migration_report(migrated: DataFrame, set_aside: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per legacy sale: its new keys, the ids that own them and since when its customer row exists.

    The ids are looked up by the stored keys, so the report shows what the migrated table holds.
    """
    out = migrated.select("sls_id", F.lit(None).cast("string").alias(MISSING), *[s.key for s in REFERENCES])
    for spec in REFERENCES:
        since = [F.col("row_insrt_tms").alias("customer_from")] if spec is CUSTOMER else []
        out = out.join(dims[spec.name].select(spec.key, spec.id, *since), spec.key, "left")
    columns = ["sls_id", MISSING, *[s.key for s in REFERENCES], *[s.id for s in REFERENCES], "customer_from"]
    return out.select(*columns).unionByName(set_aside.select("sls_id", MISSING), allowMissingColumns=True)
