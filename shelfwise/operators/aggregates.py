"""The star join and the monthly sales aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.scalars import load_timestamp, month_key, year_month_key
from shelfwise.session import new_work_dir, write_and_read

MONTHLY_KEYS = ("pdt_ky", "locn_ky", "ctgry_ky", "month_ky")
MONTH_ORDER = ("month_ky", "locn_ky", "pdt_ky")


def star_join(fact: DataFrame, store: DataFrame, product: DataFrame, subcategory: DataFrame,
              category: DataFrame) -> DataFrame:
    """Each sale with its store, product, subcategory and category rows, by key.

    Inner joins: closed rows match too, and a sale with any missing link drops
    out.  The dimension sides are tiny next to the fact; the planner broadcasts
    them by their measured size and adaptive execution re-plans from runtime
    sizes.
    """
    s = store.select("locn_ky", "locn_id", "locn_desc")
    p = product.select("pdt_ky", "pdt_id", "pdt_desc", "sub_ctgry_ky")
    sc = subcategory.select("sub_ctgry_ky", "sub_ctgry_id", "sub_ctgry_desc", "ctgry_ky")
    c = category.select("ctgry_ky", "ctgry_id", "ctgry_desc")
    return (
        fact.join(s, "locn_ky", "inner")
        .join(p, "pdt_ky", "inner")
        .join(sc, "sub_ctgry_ky", "inner")
        .join(c, "ctgry_ky", "inner")
    )


def _single_totals(wide: DataFrame, grain: str) -> DataFrame:
    """Each sale as the total of itself."""
    key = month_key("transaction_time") if grain == "month" else year_month_key("transaction_time")
    return wide.select("pdt_ky", "locn_ky", "ctgry_ky", key.cast("int").alias("month_ky"), F.col("qty").alias("total_qty"),
                       F.col("amt").alias("total_amt"), F.col("dscnt").alias("total_dscnt"))


def _summed(totals: DataFrame) -> DataFrame:
    """Totals added up by key."""
    return totals.groupBy(*MONTHLY_KEYS).agg(
        F.sum("total_qty").cast("long").alias("total_qty"),
        F.sum("total_amt").cast("decimal(30,2)").alias("total_amt"),
        F.sum("total_dscnt").cast("decimal(30,2)").alias("total_dscnt"))


def monthly_sales(wide: DataFrame, grain: str = "month", in_order: bool = False) -> DataFrame:
    """Quantity, amount and discount per product, store, category and month.

    ``grain='month'`` keys months 1 to 12, pooling years; ``'year_month'``
    keys ``yyyymm``.  Sums skip NULLs, so a group of only NULL discounts totals
    NULL.  Discount is not subtracted.  Partial sums are taken before the
    shuffle, so a hot store or product shrinks map-side.

    ``in_order`` is for totals that :func:`order_by_month` sorts next: the sales are dealt
    out in that order before they are summed, and the totals need no shuffle of their own.
    """
    sales = _single_totals(wide, grain)
    return _summed(sales.repartitionByRange(*MONTH_ORDER) if in_order else sales)


def stamp_aggregate(agg: DataFrame, as_of) -> DataFrame:
    """Add the aggregate's insert and update times (both the refresh time)."""
    t = load_timestamp(as_of)
    return agg.withColumn("row_insrt_tms", t).withColumn("row_updt_tms", t)


def order_by_month(agg: DataFrame) -> DataFrame:
    """Rows in ascending month order, as the aggregate table is written.

    Stores and products follow in the order, so that one month may be split over
    several tasks.
    """
    return agg.orderBy(*MONTH_ORDER)


def ordered_string_agg(df: DataFrame, by: str, value: str, sep: str = ",") -> DataFrame:
    """Per ``by``: the values joined by ``sep`` in ascending value order, and their count."""
    return df.filter(F.col(by).isNotNull()).groupBy(by).agg(
        F.expr(f"listagg(cast({value} as string), '{sep}') within group (order by {value})").alias("joined"),
        F.count(F.lit(1)).alias("n"))


def product_categories(dims: dict[str, DataFrame]) -> DataFrame:
    """The category key each product key groups under (product -> subcategory -> category)."""
    p = dims["product"].select("pdt_ky", "sub_ctgry_ky")
    sc = dims["subcategory"].select("sub_ctgry_ky", "ctgry_ky")
    c = dims["category"].select("ctgry_ky")
    return p.join(sc, "sub_ctgry_ky").join(c, "ctgry_ky").select("pdt_ky", "ctgry_ky")


def incremental_monthly_sales(previous: DataFrame, fact_before: DataFrame, fact_new: DataFrame,
                              dims_before: dict[str, DataFrame], dims_after: dict[str, DataFrame],
                              grain: str = "month") -> DataFrame:
    """Bring a monthly aggregate up to date without rebuilding it.

    Fact rows never change, and store and product keys are stable, so a group
    can only move when a product's category key changes (a re-keyed or moved
    subcategory or category).  The result is the previous aggregate minus the
    products whose category changed, plus those products' history regrouped,
    plus the newly appended sales, summed by key.  Partial sums add up
    exactly, and a group whose discounts are all NULL stays NULL.  All of these are
    shuffled once, in the order of :func:`order_by_month`, which then needs no shuffle.
    """
    before = product_categories(dims_before).withColumnRenamed("ctgry_ky", "_c0")
    # Written, so that the planner sees how small the products are and leaves the sales in place.
    products = write_and_read(before.join(product_categories(dims_after), "pdt_ky", "full_outer"),
                              new_work_dir(previous.sparkSession, "product-categories"))
    moved = products.filter(~F.col("_c0").eqNullSafe(F.col("ctgry_ky"))).select("pdt_ky")
    after = products.filter(F.col("ctgry_ky").isNotNull()).select("pdt_ky", "ctgry_ky")
    stores = dims_after["store"].select("locn_ky")

    def single(fact):
        return _single_totals(fact.join(stores, "locn_ky").join(after, "pdt_ky"), grain)

    regrouped, fresh = single(fact_before.join(moved, "pdt_ky", "left_semi")), single(fact_new)
    kept = previous.join(moved, "pdt_ky", "left_anti").select(*fresh.columns)
    return _summed(kept.unionByName(regrouped).unionByName(fresh).repartitionByRange(*MONTH_ORDER))
