"""Analytical reports over the source extracts.

These jobs read the operational tables directly (by business id), without
the warehouse: sales as of the last snapshot, joined to the dimension
snapshot of that date.  Each one is a few joins and a partial aggregation.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.scalars import any_differs, year_month_key
from shelfwise.model import DIMENSIONS, SALES_SOURCE_COLUMNS, SNAPSHOT_DATES, DimensionSpec
from shelfwise.sources.snapshots import (
    as_date, extracted_before, first_sent, sales_source, snapshot_rows,
)

LAST_SNAPSHOT = SNAPSHOT_DATES[-1]
MONEY = "decimal(30,2)"


def _sum_money(c: str) -> F.Column:
    return F.sum(c).cast(MONEY)


def sales_with_category(sales: DataFrame, products: DataFrame, subcategories: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """Sales linked product -> subcategory -> category by id; broken links drop out."""
    p = products.select(F.col("id").alias("product_id"), "subcategory_id")
    s = subcategories.select(F.col("id").alias("subcategory_id"), "category_id")
    c = categories.select(F.col("id").alias("category_id"))
    return sales.join(p, "product_id").join(s, "subcategory_id").join(c, "category_id")


def sales_with_geography(sales: DataFrame, stores: DataFrame, regions: DataFrame,
                         countries: DataFrame) -> DataFrame:
    """Sales linked store -> region -> country by id; broken links drop out."""
    st = stores.select(F.col("id").alias("store_id"), "region_id")
    rg = regions.select(F.col("id").alias("region_id"), "country_id")
    co = countries.select(F.col("id").alias("country_id"))
    return sales.join(st, "store_id").join(rg, "region_id").join(co, "country_id")


def monthly_sales_by_id(sales: DataFrame, stores: DataFrame, products: DataFrame,
                        subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly totals per product, store, category and month 1-12, by business id."""
    st = stores.select(F.col("id").alias("store_id"))
    wide = sales_with_category(sales.join(st, "store_id"), products, subcategories, categories)
    return wide.groupBy("product_id", "store_id", "category_id",
                        F.month("transaction_time").cast("int").alias("month_ky")).agg(
        F.sum("quantity").cast("long").alias("total_qty"),
        _sum_money("amount").alias("total_amt"),
        _sum_money("discount").alias("total_dscnt"))


def sales_rollup_geography(sales: DataFrame, stores: DataFrame, regions: DataFrame,
                           countries: DataFrame) -> DataFrame:
    """Totals over every prefix of (country, region, store) crossed with every
    prefix of (year, quarter); rolled-up columns are NULL and the levels say how
    many of each are set."""
    wide = sales_with_geography(sales, stores, regions, countries).select(
        "country_id", "region_id", "store_id",
        F.year("transaction_time").alias("year"), F.quarter("transaction_time").alias("quarter"),
        "quantity", "amount", "discount")
    geo = [["country_id", "region_id", "store_id"], ["country_id", "region_id"], ["country_id"], []]
    tim = [["year", "quarter"], ["year"], []]
    sets = [[F.col(c) for c in g + t] for g in geo for t in tim]
    cols = ["country_id", "region_id", "store_id", "year", "quarter"]
    grouped = wide.groupingSets(sets, *cols).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").cast("long").alias("total_qty"),
        _sum_money("amount").alias("total_amt"),
        _sum_money("discount").alias("total_dscnt"),
        (F.lit(3) - F.grouping("country_id") - F.grouping("region_id") - F.grouping("store_id"))
        .cast("int").alias("geo_level"),
        (F.lit(2) - F.grouping("year") - F.grouping("quarter")).cast("int").alias("time_level"))
    return grouped.select(
        F.col("country_id").cast("long"), F.col("region_id").cast("long"), F.col("store_id").cast("long"),
        F.col("year").cast("int"), F.col("quarter").cast("int"), "geo_level", "time_level",
        "sales", "total_qty", "total_amt", "total_dscnt")


def month_grid(categories: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Every category with every month in ``[first_month, last_month]``.

    The months are generated per category row (a bounded explode over the
    calendar range), not by a join.
    """
    seq = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month"))
    return categories.select(F.col("id").alias("category_id"), F.explode(seq).alias("_m")).select(
        "category_id", (F.year("_m") * 100 + F.month("_m")).cast("int").alias("month_ky"))


def category_sales_by_calendar_month(sales: DataFrame, products: DataFrame, subcategories: DataFrame,
                                     categories: DataFrame) -> DataFrame:
    """Per category and calendar month of the sales period, zeros where nothing sold."""
    bounds = sales.agg(F.min("transaction_time").alias("lo"), F.max("transaction_time").alias("hi")).first()
    if bounds["lo"] is None:
        return month_grid(categories, dt.date(2000, 1, 1), dt.date(1999, 12, 1))
    first = dt.date(bounds["lo"].year, 1, 1)
    last = dt.date(bounds["hi"].year, 12, 1)
    wide = sales_with_category(sales, products, subcategories, categories)
    totals = wide.groupBy("category_id", year_month_key("transaction_time").alias("month_ky")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("long").alias("total_qty"),
        _sum_money("amount").alias("total_amt"), _sum_money("discount").alias("total_dscnt"))
    grid = month_grid(categories.select("id").distinct(), first, last)
    zero = F.lit(0)
    return grid.join(totals, ["category_id", "month_ky"], "left").select(
        F.col("category_id").cast("long"), "month_ky",
        F.coalesce("sales", zero).cast("long").alias("sales"),
        F.coalesce("total_qty", zero).cast("long").alias("total_qty"),
        F.coalesce("total_amt", zero.cast(MONEY)).cast(MONEY).alias("total_amt"),
        F.coalesce("total_dscnt", zero.cast(MONEY)).cast(MONEY).alias("total_dscnt"))


def discount_share_by_category_month(sales: DataFrame, products: DataFrame, subcategories: DataFrame,
                                     categories: DataFrame) -> DataFrame:
    wide = sales_with_category(sales, products, subcategories, categories)
    agg = wide.groupBy(F.col("category_id").cast("long").alias("category_id"),
                       year_month_key("transaction_time").alias("month_ky")).agg(
        _sum_money("amount").alias("total_amt"),
        F.coalesce(F.sum("discount"), F.lit(0)).cast(MONEY).alias("total_dscnt"),
        F.count_if(F.col("discount").isNull()).cast("long").alias("null_discounts"))
    share = F.when(F.col("total_amt") == 0, F.lit(None)).otherwise(
        F.col("total_dscnt").cast("double") / F.col("total_amt").cast("double"))
    return agg.withColumn("discount_share", share.cast("double"))


def top_products_per_store_month(sales: DataFrame, k: int = 3, splits: int = 32) -> DataFrame:
    """The ``k`` products with the highest amount per store and year-month.

    Amounts are summed per (store, month, product) first, with partial sums
    before the shuffle.  Ranking is then done in two exact steps so that a
    store selling almost every product (the online shop) never puts one whole
    group into a single window: the products of a group are spread over
    ``splits`` sub-groups by a hash of the product id, each sub-group keeps its
    own top ``k``, and the final ranking sees at most ``k * splits`` rows per
    group.  Ties go to the smaller product id.
    """
    totals = sales.groupBy("store_id", year_month_key("transaction_time").alias("month_ky"),
                           "product_id").agg(_sum_money("amount").alias("total_amt"))
    order = [F.col("total_amt").desc(), F.col("product_id")]
    part = F.pmod(F.xxhash64("product_id"), F.lit(splits))
    local = Window.partitionBy("store_id", "month_ky", "_split").orderBy(*order)
    candidates = totals.withColumn("_split", part).withColumn("_r", F.row_number().over(local)) \
        .filter(F.col("_r") <= k).drop("_split", "_r")
    final = Window.partitionBy("store_id", "month_ky").orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final).cast("int")).filter(F.col("rank") <= k) \
        .select("store_id", "month_ky", "rank", "product_id", "total_amt")


def product_hierarchy_paths(products: DataFrame, subcategories: DataFrame,
                            categories: DataFrame) -> DataFrame:
    s = subcategories.select(F.col("id").alias("_sid"), "category_id", "subcategory_desc")
    c = categories.select(F.col("id").alias("_cid"), "category_desc")
    j = products.join(s, products["subcategory_id"] == s["_sid"], "left") \
        .join(c, F.col("category_id") == c["_cid"], "left")
    return j.select(
        F.col("id").alias("product_id"), "product_desc", "subcategory_id",
        F.when(F.col("_sid").isNotNull(), F.col("subcategory_desc")).alias("subcategory_desc"),
        F.when(F.col("_sid").isNotNull(), F.col("category_id")).alias("category_id"),
        F.when(F.col("_sid").isNotNull(), F.col("category_desc")).alias("category_desc"))


def customer_purchase_summary(sales: DataFrame) -> DataFrame:
    named = sales.filter(F.col("customer_id").isNotNull())
    per_store = named.groupBy("customer_id", "store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("amount").alias("a"),
        F.sum("discount").alias("d"), F.min("transaction_time").alias("t0"),
        F.max("transaction_time").alias("t1"))
    return per_store.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("sales"), F.sum("q").cast("long").alias("total_qty"),
        _sum_money("a").alias("total_amt"), _sum_money("d").alias("total_dscnt"),
        F.min("t0").alias("first_purchase"), F.max("t1").alias("last_purchase"),
        F.count(F.lit(1)).cast("long").alias("stores"))


def duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Sale ids sent more than once: copies, distinct versions, first and last
    extract time, and the quantity change between the first and last sent row."""
    values = [c for c in purchases.columns if c not in ("id", "extracted_at")]
    versions = purchases.groupBy("id", *values).agg(
        F.count(F.lit(1)).alias("_n"), F.min("extracted_at").alias("_first"),
        F.max("extracted_at").alias("_last"))
    # The first-sent and last-sent rows; ties on time go to the smallest and
    # the largest row, so the choice never depends on partitioning.
    per_id = versions.groupBy("id").agg(
        F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("_first").alias("first_extracted_at"), F.max("_last").alias("last_extracted_at"),
        F.min(F.struct("_first", *values)).alias("_r0"), F.max(F.struct("_last", *values)).alias("_r1"))
    return per_id.filter(F.col("copies") >= 2).select(
        "id", "copies", "versions", "first_extracted_at", "last_extracted_at",
        (F.col("versions") > 1).alias("edited"),
        (F.col("_r1.quantity") - F.col("_r0.quantity")).cast("long").alias("quantity_delta"))


def late_purchases(purchases: DataFrame, snapshot_dates=SNAPSHOT_DATES) -> DataFrame:
    """Sales first extracted more than one calendar day after the sale."""
    first = first_sent(purchases)
    sale_day = F.to_date("transaction_time")
    ext_day = F.to_date("first_extracted_at")
    missed = F.lit(0)
    for d in snapshot_dates:
        s = F.lit(as_date(d))
        missed = missed + F.when((sale_day <= s) & (s < ext_day), 1).otherwise(0)
    return first.withColumn("delay_days", F.datediff(ext_day, sale_day).cast("int")) \
        .filter(F.col("delay_days") > 1).select(
        "id", "store_id", "transaction_time", "first_extracted_at", "delay_days",
        missed.cast("int").alias("missed_snapshots"))


def sales_with_customer_snapshot(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Each named sale with the customer's row from the snapshot in effect on the
    sale's date (else the earliest snapshot holding the customer)."""
    attrs = ["customer_first_name", "customer_middle_name", "customer_last_name", "customer_address"]
    # At most one entry per snapshot date, so each list is bounded by the
    # number of snapshots, not by the data.
    versions = customers.groupBy(F.col("id").alias("customer_id")).agg(
        F.sort_array(F.collect_list(F.struct("snapshot_date", *attrs))).alias("_v"))
    named = sales.filter(F.col("customer_id").isNotNull()).select(
        "id", "customer_id", F.to_date("transaction_time").alias("_d"))
    j = named.join(versions, "customer_id", "left")
    before = F.filter("_v", lambda x: x["snapshot_date"] <= F.col("_d"))
    pick = F.when(F.size(before) > 0, F.element_at(before, -1)).otherwise(F.element_at("_v", 1))
    j = j.withColumn("_p", pick)
    return j.select("id", "customer_id", F.col("_p.snapshot_date").alias("snapshot_date"),
                    *[F.col(f"_p.{a}").alias(a) for a in attrs])


def snapshot_changes(snapshots: DataFrame, attributes: list[str], parent: str | None = None) -> DataFrame:
    """Per id and snapshot date after the first: new, returned, deleted, changed,
    moved or unchanged, compared with the previous snapshot date.

    Each id's rows are ordered by date within a window partitioned by id, so a
    window holds at most one row per snapshot date.
    """
    dates = snapshots.select("snapshot_date").distinct()
    order = Window.orderBy("snapshot_date")
    # One row per snapshot date: a table bounded by the number of snapshots.
    steps = dates.select(
        "snapshot_date", F.lag("snapshot_date").over(order).alias("_prev_date"),
        F.lead("snapshot_date").over(order).alias("_next_date"))
    tracked = ([parent] if parent else []) + attributes
    rows = snapshots.select("id", "snapshot_date", *tracked)
    by_id = Window.partitionBy("id").orderBy("snapshot_date")
    seq = rows.select(
        "id", "snapshot_date", *tracked,
        F.lag("snapshot_date").over(by_id).alias("_last_seen"),
        F.lead("snapshot_date").over(by_id).alias("_next_seen"),
        *[F.lag(c).over(by_id).alias(f"_old_{c}") for c in tracked])
    seq = seq.join(steps, "snapshot_date")
    present = seq.filter(F.col("_prev_date").isNotNull())
    attr_changed = any_differs([(F.col(f"_old_{c}"), F.col(c)) for c in attributes])
    moved = any_differs([(F.col(f"_old_{parent}"), F.col(parent))]) if parent else F.lit(False)
    kind = (
        F.when(F.col("_last_seen").isNull(), F.lit("new"))
        .when(F.col("_last_seen") < F.col("_prev_date"), F.lit("returned"))
        .when(moved, F.lit("moved"))
        .when(attr_changed, F.lit("changed"))
        .otherwise(F.lit("unchanged")))
    events = present.select("id", "snapshot_date", kind.alias("change_type"))
    gone = seq.filter(F.col("_next_date").isNotNull()
                      & (F.col("_next_seen").isNull() | (F.col("_next_seen") > F.col("_next_date"))))
    deleted = gone.select("id", F.col("_next_date").alias("snapshot_date"), F.lit("deleted").alias("change_type"))
    return events.unionByName(deleted)


def snapshot_diff(customers: DataFrame, spec: DimensionSpec) -> DataFrame:
    attrs = [s for s, _ in spec.attributes]
    return snapshot_changes(customers, attrs).filter(F.col("change_type") != "unchanged")


def dimension_change_log(snapshots: dict[str, DataFrame]) -> DataFrame:
    """Counts of new, returned, deleted, changed, moved and unchanged members per
    dimension table and snapshot date."""
    kinds = ["new", "returned", "deleted", "changed", "moved", "unchanged"]
    out = None
    for spec in DIMENSIONS:
        ch = snapshot_changes(snapshots[spec.source], [s for s, _ in spec.attributes], spec.parent_source_id)
        counts = ch.groupBy("snapshot_date").agg(
            *[F.count_if(F.col("change_type") == k).cast("long").alias(k) for k in kinds])
        counts = counts.select(F.lit(spec.source).alias("table_name"), "snapshot_date", *kinds)
        out = counts if out is None else out.unionByName(counts)
    return out


def snapshot_at_date(purchases: DataFrame, date) -> DataFrame:
    """The sales source as it stood on ``date``: first-sent row, time and copies."""
    return first_sent(extracted_before(purchases, date))


def row_fingerprint_changes(customers: DataFrame, spec: DimensionSpec, old_date, new_date) -> DataFrame:
    """For ids in both snapshots: whether the tracked attributes changed.

    Fingerprints decide; equal fingerprints are confirmed by an exact
    comparison, so a hash collision can never hide a change.
    """
    from shelfwise.functions.scalars import row_fingerprint
    attrs = [s for s, _ in spec.attributes]
    old = snapshot_rows(customers, old_date).select(
        "id", row_fingerprint(attrs).alias("_fo"), F.struct(*attrs).alias("_vo"))
    new = snapshot_rows(customers, new_date).select(
        "id", row_fingerprint(attrs).alias("_fn"), F.struct(*attrs).alias("_vn"))
    j = old.join(new, "id")
    changed = (F.col("_fo") != F.col("_fn")) | ~F.col("_vo").eqNullSafe(F.col("_vn"))
    return j.select("id", changed.alias("changed"))


def approx_distinct_customers(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct named customers per store and year-month.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``), built partially on
    the map side, so a hot store never ships its customer ids through one task.
    Small groups stay in the sketch's exact list mode, so a store-month with a
    handful of customers is counted exactly; large ones carry a relative
    standard error of about ``1.04 / sqrt(2 ** lg_config_k)`` (0.8 % by default).
    """
    sketch = F.hll_sketch_agg("customer_id", lg_config_k)
    return sales.groupBy("store_id", year_month_key("transaction_time").alias("month_ky")).agg(
        F.hll_sketch_estimate(sketch).cast("long").alias("customers_est"))


def approx_amount_quantiles(sales: DataFrame, products: DataFrame, subcategories: DataFrame,
                            categories: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of sale amount per category.

    The rank error of the sketch is at most 1 / ``accuracy`` of the group.
    """
    wide = sales_with_category(sales, products, subcategories, categories)
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return wide.groupBy(F.col("category_id").cast("long").alias("category_id")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")).select(
        "category_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of the seed and the row's key, so the sample is
    the same for the same seed however the data is partitioned.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return df.filter(h < F.lit(int(round(fraction * scale))))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase: how many buy again in
    each later month, and for how much.

    Sales are first summed per customer and month, so a customer with very many
    sales adds only one row a month to the later steps.
    """
    month = F.year("transaction_time") * 12 + F.month("transaction_time") - 1
    monthly = sales.filter(F.col("customer_id").isNotNull() & F.col("transaction_time").isNotNull()) \
        .groupBy("customer_id", month.alias("month")) \
        .agg(F.sum(F.coalesce("amount", F.lit(0))).cast("decimal(30,2)").alias("amt"))
    since_first = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    cohorts = since_first.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("amt").cast("decimal(30,2)").alias("total_amt"))
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("cohort_size", size).select(
        (F.floor(F.col("cohort") / 12) * 100 + F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"), "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "total_amt")


def category_sales_restated(purchases: DataFrame, products: DataFrame, subcategories: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Monthly sales per category as classified when sold, and as classified in the last snapshot.

    A sale takes all links product -> subcategory -> category from one snapshot: the
    latest one by its day, or the earliest of all.  A broken link gives a NULL category.
    Sales are summed per product first, so each product's history is looked up once
    for each of its months, and both classifications come from the same sums.
    """
    dates = sorted(r[0] for r in categories.select("snapshot_date").distinct().collect())
    sub = subcategories.select("snapshot_date", F.col("id").alias("subcategory_id"), "category_id")
    cat = categories.select("snapshot_date", F.col("id").alias("category_id"), F.lit(True).alias("_known"))
    links = products.join(sub, ["snapshot_date", "subcategory_id"], "left").join(cat, ["snapshot_date", "category_id"], "left")
    category = F.when(F.col("_known"), F.col("category_id")).alias("category_id")
    history = links.groupBy(F.col("id").alias("product_id")).agg(F.collect_set(F.struct("snapshot_date", category)).alias("_links"))

    day = F.col("transaction_time").cast("date")
    held = F.array(*[F.lit(d) for d in dates])
    sold_on = F.coalesce(F.array_max(F.filter(held, lambda d: d <= day)), F.lit(dates[0]))
    sums = final_sales(purchases, dates[-1]).filter(day.isNotNull()) \
        .groupBy("product_id", sold_on.alias("_sold_on"), year_month_key("transaction_time").alias("month_ky")) \
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce("amount", F.lit(0))).cast(MONEY).alias("_amt"))

    def category_on(date) -> F.Column:
        return F.get(F.filter("_links", lambda link: link["snapshot_date"] == date), F.lit(0))["category_id"]

    none, nothing = F.lit(0).cast("long"), F.lit(0).cast(MONEY)
    sides = F.array(
        F.struct(category_on(F.col("_sold_on")).alias("category_id"), F.col("_n").alias("sold_sales"), F.col("_amt").alias("sold_amt"),
                 none.alias("now_sales"), nothing.alias("now_amt")),
        F.struct(category_on(F.lit(dates[-1])).alias("category_id"), none.alias("sold_sales"), nothing.alias("sold_amt"),
                 F.col("_n").alias("now_sales"), F.col("_amt").alias("now_amt")))
    both = sums.join(history, "product_id", "left").select("month_ky", F.inline(sides))
    return both.groupBy("category_id", "month_ky").agg(
        F.sum("sold_sales").alias("sold_sales"), _sum_money("sold_amt").alias("sold_amt"),
        F.sum("now_sales").alias("now_sales"), _sum_money("now_amt").alias("now_amt"))


def latest_and_loaded(purchases: DataFrame, fact: DataFrame) -> DataFrame:
    """Per sale id: its latest form at the source (``source``), its fact row (``loaded``), and whether they differ.

    Of rows extracted at the same latest time, the smallest counts, column by column with
    NULL first.  ``edited`` compares quantity, amount and discount of sales that both
    sides hold.  They are brought together by one aggregation over the sale ids instead
    of a join.
    """
    values = [c for c in SALES_SOURCE_COLUMNS if c != "id"]
    latest_first = -(F.col("extracted_at") - F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
    source = F.struct(latest_first.alias("_order"), *values)
    loaded = F.struct(*[c for c in fact.columns if c != "sls_id"])
    rows = purchases.select("id", source.alias("source")).unionByName(
        fact.select(F.col("sls_id").alias("id"), loaded.alias("loaded")), allowMissingColumns=True)
    pairs = (("quantity", "qty"), ("amount", "amt"), ("discount", "dscnt"))
    differs = functools.reduce(operator.or_, [~F.col(f"source.{s}").eqNullSafe(F.col(f"loaded.{f}")) for s, f in pairs])
    both = F.col("source").isNotNull() & F.col("loaded").isNotNull()
    return rows.groupBy("id").agg(F.min("source").alias("source"), F.min("loaded").alias("loaded")) \
        .withColumn("edited", both & differs)


def source_against_fact(purchases: DataFrame, fact: DataFrame) -> DataFrame:
    """Month by month, why the source's sales differ from the loaded ones.

    The source counts with each sale's latest form, the warehouse with the form it
    loaded.  ``edited`` sales were changed at the source after loading; ``held_back``
    ones are not in the fact.
    """
    sales = latest_and_loaded(purchases, fact.select("sls_id", "qty", "amt", "dscnt")).filter("source IS NOT NULL")
    held = F.col("loaded").isNotNull()
    source_amt, loaded_amt = F.coalesce("source.amount", F.lit(0)), F.coalesce("loaded.amt", F.lit(0))

    def total(amount: F.Column, where: F.Column) -> F.Column:
        return F.sum(F.when(where, amount).otherwise(0)).cast(MONEY)

    return sales.groupBy(year_month_key("source.transaction_time").alias("month_ky")).agg(
        F.count(F.lit(1)).alias("source_sales"), total(source_amt, F.lit(True)).alias("source_amt"),
        F.count_if(held).alias("loaded_sales"), total(loaded_amt, held).alias("loaded_amt"),
        F.count_if("edited").alias("edited_sales"), total(source_amt - loaded_amt, held).alias("edited_amt"),
        F.count_if(~held).alias("held_back_sales"), total(source_amt, ~held).alias("held_back_amt"))


def version_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Dimension versions found in only one of two states, whatever their surrogate ``key``:
    ``removed`` if only in ``before``, ``added`` if only in ``after``."""
    old, new = before.drop(key), after.drop(key)
    return old.exceptAll(new).select(F.lit("removed").alias("action"), "*").unionByName(
        new.exceptAll(old).select(F.lit("added").alias("action"), "*"))


def final_sales(purchases: DataFrame, date=LAST_SNAPSHOT) -> DataFrame:
    """Sales as of the last snapshot: one first-sent row per id."""
    return sales_source(purchases, date)


def expected_sql(name: str) -> str:
    """SQL (DuckDB dialect) stating what a report returns, from ``sql/<name>.sql``.

    It reads the source tables by their names and is used to test the jobs.
    """
    from pathlib import Path
    return (Path(__file__).resolve().parent / "sql" / f"{name}.sql").read_text()
