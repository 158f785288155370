"""Appending sales to the fact table with dimension keys resolved at load time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.scalars import load_timestamp
from shelfwise.model import CUSTOMER, FACT_COLUMNS, OPEN, PRODUCT, STORE
from shelfwise.operators.keys import latest_keys
from shelfwise.operators.relational import new_keys_only, update_where

REASON = "reason"


def unmatched_rows(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Source sales whose id the fact table does not hold yet.

    The candidates of one run are few next to the fact, so the fact's ids
    are narrowed by a semi join onto them first.  They are not shuffled while the
    candidates' ids fit a broadcast.
    """
    return new_keys_only(sales, "id", fact, "sls_id")


def resolve_sales(sales: DataFrame, store: DataFrame, product: DataFrame,
                  customer: DataFrame) -> DataFrame:
    """Add locn_ky, pdt_ky and customer_ky (each id's highest key) and ``reason``.

    ``reason`` names the first reference that resolves to nothing, in the
    order store, product, customer; it is NULL for a loadable sale.  A NULL
    customer id never holds a sale back.

    The key maps are broadcast by the planner when their measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffled otherwise, where
    adaptive execution splits a hot store or product.  Anonymous sales (a
    large share) skip the customer join, so NULL ids never pile up in one
    shuffle partition.
    """
    store_keys = latest_keys(store, STORE, "store_id", "locn_ky")
    product_keys = latest_keys(product, PRODUCT, "product_id", "pdt_ky")
    customer_keys = latest_keys(customer, CUSTOMER, "customer_id", "customer_ky")
    with_dims = sales.join(store_keys, "store_id", "left").join(product_keys, "product_id", "left")
    named = with_dims.filter(F.col("customer_id").isNotNull()).join(customer_keys, "customer_id", "left")
    anonymous = with_dims.filter(F.col("customer_id").isNull()) \
        .withColumn("customer_ky", F.lit(None).cast("long"))
    resolved = named.unionByName(anonymous)
    reason = (
        F.when(F.col("locn_ky").isNull(), F.lit("store"))
        .when(F.col("pdt_ky").isNull(), F.lit("product"))
        .when(F.col("customer_id").isNotNull() & F.col("customer_ky").isNull(), F.lit("customer"))
    )
    return resolved.withColumn(REASON, reason)


def fact_rows(resolved: DataFrame, as_of) -> DataFrame:
    """Loadable resolved sales as fact rows stamped with the run's time."""
    t = load_timestamp(as_of)
    return resolved.filter(F.col(REASON).isNull()).select(
        F.col("id").alias("sls_id"), "locn_ky", "pdt_ky", "customer_ky", "transaction_time",
        F.col("quantity").alias("qty"), F.col("amount").alias("amt"), F.col("discount").alias("dscnt"),
        F.lit(OPEN).alias("open_close_cd"), t.alias("row_insrt_tms"), t.alias("row_updt_tms"),
    ).select(*FACT_COLUMNS)


def append_facts(fact: DataFrame, sales: DataFrame, store: DataFrame, product: DataFrame,
                 customer: DataFrame, as_of) -> DataFrame:
    """The fact rows one run appends: sales whose id is new and whose keys resolve.

    Ids already in the fact are skipped even when their values changed at the
    source; NULL customer and discount are kept as NULL.
    """
    return fact_rows(resolve_sales(unmatched_rows(sales, fact), store, product, customer), as_of)


def correct_facts(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """``fact`` with quantity, amount, discount and update time of the sales in ``corrections``.

    ``corrections`` holds each sale id once.  All other columns and sales stay.
    """
    values = ("qty", "amt", "dscnt", "row_updt_tms")
    new = corrections.select(F.col("sls_id").alias("_corrected_id"), F.struct(*values).alias("_new"))
    marked = fact.join(new, F.col("sls_id") == F.col("_corrected_id"), "left")
    return update_where(marked, F.col("_new").isNotNull(), {c: F.col(f"_new.{c}") for c in values}).select(*fact.columns)
