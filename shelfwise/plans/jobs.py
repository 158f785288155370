"""Runnable jobs: each takes a session and the folder holding the extracts.

Every job reads the source tables of ``base_dir`` (or the warehouse loaded
from them) and returns a DataFrame.  Jobs over the warehouse share one load
per set of extracts (see :func:`shelfwise.plans.warehouse.warehouse_for`).
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.model import (
    CATEGORY, COUNTRY, CUSTOMER, DIMENSIONS, DIMENSIONS_BY_NAME, PRODUCT, REGION, SNAPSHOT_DATES,
    STORE, SUBCATEGORY,
)
from shelfwise.operators import calendars, quality
from shelfwise.operators.aggregates import monthly_sales, order_by_month, star_join
from shelfwise.operators.dimensions import (
    insert_new_members as insert_members, keys_needed, resolve_snapshot, scd1_overwrite as overwrite1,
    scd2_version as version2, soft_delete as close_missing, sync_type1 as sync1, sync_type2 as sync2,
)
from shelfwise.operators.facts import append_facts as append_sales
from shelfwise.operators.facts import unmatched_rows as unmatched_sales
from shelfwise.operators.hierarchy import key_remap as remap_keys
from shelfwise.operators.hierarchy import rekey_children as rekey
from shelfwise.operators.history import facts_with_version
from shelfwise.operators.keys import latest_keys, max_key
from shelfwise.operators.publish import publish_new_rows as publish_insert
from shelfwise.operators.publish import publish_upsert as publish_merge
from shelfwise.functions.scalars import any_differs, changed_columns, equals_ignore_case, load_timestamp
from shelfwise.plans import reports
from shelfwise.plans.corrections import correct_sales
from shelfwise.plans.forecast import forecast_category_demand as forecast_demand
from shelfwise.plans.recommendations import also_bought_products as also_bought
from shelfwise.plans.warehouse import Sources, Warehouse, warehouse_for
from shelfwise.session import new_work_dir, write_and_read
from shelfwise.sources.layers import create_layers, fill_calendars, layer_table, layer_tables
from shelfwise.sources.snapshots import (
    as_date, as_timestamp, dimension_snapshot, extracted_before, read_table, sales_source, snapshot_rows,
)

FIRST, SECOND, THIRD, LAST = SNAPSHOT_DATES
CORRECTED_AT = dt.datetime(2024, 1, 2)
AS_OF_POINT = dt.datetime(2023, 11, 15, 12, 0, 0)
STORE_NAME = "online shop"
FORECAST_START = dt.date(2023, 10, 2)
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


# -- shared inputs ---------------------------------------------------------
def _sources(spark: SparkSession, base_dir: str) -> Sources:
    return Sources.read(spark, base_dir)


def _snap(spark, base_dir, spec, date=LAST) -> DataFrame:
    return dimension_snapshot(read_table(spark, base_dir, spec.source), spec, date)


def _source_snapshots(spark, base_dir, date=LAST) -> dict[str, DataFrame]:
    """The eight source tables as of ``date``; sales with every extracted row."""
    out = {d.source: snapshot_rows(read_table(spark, base_dir, d.source), date) for d in DIMENSIONS}
    out["sales"] = extracted_before(read_table(spark, base_dir, "purchases"), date).drop("extracted_at")
    return out


def _final_sales(spark, base_dir) -> DataFrame:
    return reports.final_sales(read_table(spark, base_dir, "purchases"))


def _next_step(spark, base_dir, spec):
    """W = warehouse after the first two runs, S = third snapshot, T = its date,
    and the third run's dimensions (W after syncing S)."""
    wh = warehouse_for(spark, base_dir)
    w = wh.dimension(SECOND, spec.name)
    s = _snap(spark, base_dir, spec, THIRD)
    return wh, w, s, as_timestamp(THIRD)


# -- warehouse loads -------------------------------------------------------
def load_first_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the first load into an empty warehouse gave each table."""
    wh = warehouse_for(spark, base_dir)
    return wh.report([FIRST]).select(
        "table_name", F.col("inserted").alias("rows_loaded"), F.col("held_back").alias("rows_held_back"))


def load_warehouse_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and table: rows inserted, closed, overwritten and held back."""
    wh = warehouse_for(spark, base_dir)
    return wh.report(wh.runs())


def _replay_dimension(name):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        wh = warehouse_for(spark, base_dir)
        return wh.dimension(wh.last_run, name)
    job.__name__ = f"replay_{name}_dimension"
    job.__doc__ = f"The {name} dimension after every snapshot run."
    return job


replay_country_dimension = _replay_dimension("country")
replay_region_dimension = _replay_dimension("region")
replay_store_dimension = _replay_dimension("store")
replay_category_dimension = _replay_dimension("category")
replay_subcategory_dimension = _replay_dimension("subcategory")
replay_product_dimension = _replay_dimension("product")
replay_customer_dimension = _replay_dimension("customer")


def replay_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales fact after every run."""
    return warehouse_for(spark, base_dir).fact()


def held_back_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members and sales the final run held back, and since which run."""
    wh = warehouse_for(spark, base_dir)
    runs = wh.runs()
    final = wh.held(runs[-1])
    member = ["table_name", "id_value"]
    history = functools.reduce(DataFrame.unionByName, [
        wh.held(d).select(*member, F.lit(d).alias("run_date")) for d in runs]).join(
        final.select(*member), member, "left_semi").distinct()
    # A member is loaded by every run whose snapshot holds it without its being
    # held back; the last such run ends the earlier held periods.  Sales are
    # never held back again once they are loaded.
    sent = functools.reduce(DataFrame.unionByName, [
        read_table(spark, base_dir, spec.source).filter(F.col("snapshot_date").isin(runs)).select(
            F.lit(spec.name).alias("table_name"), F.col("id").alias("id_value"),
            F.col("snapshot_date").alias("run_date")) for spec in DIMENSIONS if spec.parent])
    loaded = sent.join(final.select(*member), member, "left_semi") \
        .join(history, [*member, "run_date"], "left_anti") \
        .groupBy(*member).agg(F.max("run_date").alias("_loaded"))
    spans = history.join(loaded, member, "left") \
        .filter(F.col("_loaded").isNull() | (F.col("run_date") > F.col("_loaded"))) \
        .groupBy(*member).agg(F.min("run_date").alias("first_held"))
    return final.join(spans, member, "left").select(*member, "reason", "first_held")


def resume_interrupted_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finish a run that wrote its dimensions but stopped before appending sales.

    Three runs are loaded, the last run stops after its dimensions, and the
    whole run is then started again with the same snapshot and ``as_of``.
    """
    wh = Warehouse(spark, new_work_dir(spark, "resume"))
    src = _sources(spark, base_dir)
    *earlier, last = src.dates()
    wh.replay(src, earlier, publish=False)
    previous = earlier[-1] if earlier else None
    wh.load(src, last, previous, publish=False, stop_after_dimensions=True)
    wh.load(src, last, previous, publish=False)
    return wh.fact()


# -- aggregates over the warehouse -----------------------------------------
def _wide(wh: Warehouse) -> DataFrame:
    run = wh.last_run
    dims = wh.dimensions(run)
    return star_join(wh.fact(upto=run), dims["store"], dims["product"], dims["subcategory"], dims["category"])


def star_join_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loaded sale with its store, product, subcategory and category rows."""
    wide = _wide(warehouse_for(spark, base_dir))
    return wide.select("sls_id", "transaction_time", "qty", "amt", "dscnt", "locn_id", "locn_desc",
                       "pdt_id", "pdt_desc", "sub_ctgry_id", "sub_ctgry_desc", "ctgry_id", "ctgry_desc")


def refresh_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly sales aggregate as the last run rebuilt it (years pooled)."""
    wh = warehouse_for(spark, base_dir)
    return wh.aggregate(wh.last_run)


def monthly_sales_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly aggregate at ``yyyymm`` grain, joining the calendar month table."""
    return monthly_sales(_wide(warehouse_for(spark, base_dir)), grain="year_month")


def reconcile_aggregate_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact totals against aggregate totals plus what the star join dropped."""
    wh = warehouse_for(spark, base_dir)
    fact = wh.fact()
    wide = _wide(wh)
    dropped = fact.join(wide.select(F.col("sls_id").alias("_k")), F.col("sls_id") == F.col("_k"), "left_anti")
    agg = wh.aggregate(wh.last_run)
    money = "decimal(38,2)"
    f = fact.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(money).alias(m)
                   for c, m in (("qty", "qty"), ("amt", "amt"), ("dscnt", "dscnt"))])
    a = agg.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(money).alias(m)
                  for c, m in (("total_qty", "qty"), ("total_amt", "amt"), ("total_dscnt", "dscnt"))])
    d = dropped.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(money).alias(m)
                      for c, m in (("qty", "qty"), ("amt", "amt"), ("dscnt", "dscnt"))],
                    F.count(F.lit(1)).alias("n"))

    def melt(df, name, extra=None):
        fields = lambda m: [F.lit(m).alias("measure"), F.col(m).alias(name)] + (
            [F.col(extra).alias("dropped_sales")] if extra else [])
        return df.select(F.explode(F.array(*[
            F.struct(*fields(m)) for m in ("qty", "amt", "dscnt")
        ])).alias("_r")).select("_r.*")

    out = melt(f, "fact_total").join(melt(a, "aggregate_total"), "measure") \
        .join(melt(d, "dropped_total", "n"), "measure")
    return out.select("measure", "fact_total", "aggregate_total", "dropped_total",
                      F.col("dropped_sales").cast("long"))


def incremental_monthly_sales_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold the last run's new sales, and regrouping caused by re-keyed
    categories, into the previous run's aggregate; equal to a full rebuild."""
    from shelfwise.operators.aggregates import incremental_monthly_sales
    wh = warehouse_for(spark, base_dir)
    previous, last = wh.runs()[-2:]
    before, after = wh.dimensions(previous), wh.dimensions(last)
    out = incremental_monthly_sales(
        wh.aggregate(previous), wh.fact(upto=previous), wh.appended(last), before, after)
    return write_and_read(order_by_month(out), new_work_dir(spark, "monthly-sales"))


def publish_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target tables after publishing the last run: rows and open rows per table."""
    wh = warehouse_for(spark, base_dir)
    parts = []
    for spec in DIMENSIONS:
        t = wh.target(wh.last_run, spec.name)
        parts.append(t.agg(F.count(F.lit(1)).alias("rows"),
                           F.count_if(F.col("open_close_cd") == "Y").alias("open_rows"))
                     .select(F.lit(spec.name).alias("table_name"), "rows", "open_rows"))
    t = wh.target_fact()
    parts.append(t.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("open_close_cd") == "Y").alias("open_rows"))
                 .select(F.lit("sales").alias("table_name"), "rows", "open_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("rows").cast("long"), F.col("open_rows").cast("long"))


def _publish(spark, base_dir, how) -> DataFrame:
    wh = warehouse_for(spark, base_dir)
    target, working = wh.dimension(SECOND, "customer"), wh.dimension(THIRD, "customer")
    out = how(target, working, CUSTOMER.key)
    path = new_work_dir(spark, "published-customer")
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(CUSTOMER.schema()).parquet(path)


def publish_new_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer target after adding rows whose key it lacks; published rows stay."""
    return _publish(spark, base_dir, publish_insert)


def publish_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer target after an upsert by key: closures reach the target."""
    return _publish(spark, base_dir, publish_merge)


def rekey_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each child row of the four hierarchy edges with the id owning its parent key
    and whether that key is the id's highest."""
    wh = warehouse_for(spark, base_dir)
    dims = wh.dimensions(wh.last_run)
    out = None
    for spec in (REGION, STORE, SUBCATEGORY, PRODUCT):
        parent_spec = DIMENSIONS_BY_NAME[spec.parent]
        parent = dims[spec.parent]
        child = rekey(dims[spec.name], spec, parent, parent_spec)
        owners = parent.select(F.col(parent_spec.key).alias("_k"), F.col(parent_spec.id).alias("parent_id"))
        newest = latest_keys(parent, parent_spec, "parent_id", "_newest")
        rows = child.join(owners, child[spec.parent_key] == owners["_k"], "left") \
            .join(newest, "parent_id", "left").select(
            F.lit(spec.name).alias("table_name"), F.col(spec.id).alias("child_id"), "row_insrt_tms",
            "parent_id",
            F.when(F.col(spec.parent_key).isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.col(spec.parent_key) == F.col("_newest")).alias("parent_is_latest"))
        out = rows if out is None else out.unionByName(rows)
    return out


def customer_version_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's version that was current at a point in time."""
    wh = warehouse_for(spark, base_dir)
    dim = wh.dimension(wh.last_run, "customer")
    t = load_timestamp(AS_OF_POINT)
    current = (F.col("row_insrt_tms") <= t) & ((F.col("open_close_cd") == "Y") | (F.col("row_updt_tms") > t))
    return dim.filter(current).select(
        "customer_id", "customer_fst_nm", "customer_mid_nm", "customer_lst_nm", "customer_addr", "row_insrt_tms")


# -- one step from the two-run warehouse -----------------------------------
def assign_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys for every new customer member and version of the third run."""
    wh, w, s, t = _next_step(spark, base_dir, CUSTOMER)
    return keys_needed(w, resolve_snapshot(s, CUSTOMER), CUSTOMER, max_key(w, CUSTOMER.key)).select(
        "customer_id", "is_new_version", "customer_ky")


def insert_new_members(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, w, s, t = _next_step(spark, base_dir, CUSTOMER)
    return insert_members(w, resolve_snapshot(s, CUSTOMER), CUSTOMER, t, max_key(w, CUSTOMER.key))


def scd2_version(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, w, s, t = _next_step(spark, base_dir, CUSTOMER)
    return version2(w, resolve_snapshot(s, CUSTOMER), CUSTOMER, t, max_key(w, CUSTOMER.key))


def soft_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, w, s, t = _next_step(spark, base_dir, CUSTOMER)
    return close_missing(w, s.select("id"), CUSTOMER, t)


def sync_type2(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, w, s, t = _next_step(spark, base_dir, CUSTOMER)
    return sync2(w, resolve_snapshot(s, CUSTOMER), CUSTOMER, t, max_key(w, CUSTOMER.key))


def _product_step(spark, base_dir):
    wh, w, s, t = _next_step(spark, base_dir, PRODUCT)
    parent = wh.dimension(THIRD, "subcategory")
    return w, resolve_snapshot(s, PRODUCT, parent, SUBCATEGORY), parent, t


def scd1_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    w, resolved, parent, t = _product_step(spark, base_dir)
    return overwrite1(w, resolved, PRODUCT, t, parent, SUBCATEGORY)


def sync_type1(spark: SparkSession, base_dir: str) -> DataFrame:
    w, resolved, parent, t = _product_step(spark, base_dir)
    return sync1(w, resolved, PRODUCT, t, max_key(w, PRODUCT.key), parent, SUBCATEGORY)


def detect_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open customers whose snapshot row differs, naming the changed columns."""
    wh, w, s, t = _next_step(spark, base_dir, CUSTOMER)
    snap = resolve_snapshot(s, CUSTOMER).select(
        F.col("customer_id").alias("_sid"), *[F.col(a).alias(f"_s_{a}") for a in CUSTOMER.attribute_columns])
    j = w.filter(F.col("open_close_cd") == "Y").join(snap, F.col("customer_id") == F.col("_sid"))
    pairs = [(F.col(a), F.col(f"_s_{a}")) for a in CUSTOMER.attribute_columns]
    return j.filter(any_differs(pairs)).select(
        "customer_id", changed_columns(pairs, CUSTOMER.attribute_columns).alias("changed_columns"))


def missing_from_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open customer ids that the snapshot no longer holds."""
    wh, w, s, t = _next_step(spark, base_dir, CUSTOMER)
    return w.filter(F.col("open_close_cd") == "Y").join(
        s.select(F.col("id").alias("customer_id")), "customer_id", "left_anti").select("customer_id").distinct()


def unmatched_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Third-run source sales whose id the two-run fact does not hold."""
    wh = warehouse_for(spark, base_dir)
    sales = sales_source(read_table(spark, base_dir, "purchases"), THIRD)
    return unmatched_sales(sales, wh.fact(upto=SECOND)).drop("first_extracted_at")


def key_remap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stale category keys held by subcategory rows and their current keys."""
    wh = warehouse_for(spark, base_dir)
    return remap_keys(wh.dimension(SECOND, "subcategory"), SUBCATEGORY, wh.dimension(THIRD, "category"),
                      CATEGORY).select("old_ky", F.col("parent_id").alias("category_id"), "new_ky")


def rekey_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region rows re-pointed at their country's current key."""
    wh = warehouse_for(spark, base_dir)
    out = rekey(wh.dimension(SECOND, "region"), REGION, wh.dimension(THIRD, "country"), COUNTRY,
                with_parent_id=True)
    return out.select("rgn_ky", "rgn_id", "cntry_ky", F.col("parent_id").alias("country_id_of_key"),
                      "rgn_desc", "open_close_cd", "row_insrt_tms", "row_updt_tms")


def append_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales the third run appends to the two-run fact."""
    wh = warehouse_for(spark, base_dir)
    dims = wh.dimensions(THIRD)
    sales = sales_source(read_table(spark, base_dir, "purchases"), THIRD)
    return append_sales(wh.fact(upto=SECOND), sales, dims["store"], dims["product"], dims["customer"],
                        as_timestamp(THIRD))


# -- reports straight from the extracts ------------------------------------
def monthly_sales_from_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    r = lambda n: snapshot_rows(read_table(spark, base_dir, n), LAST)
    return reports.monthly_sales_by_id(_final_sales(spark, base_dir), r("stores"), r("products"),
                                       r("subcategories"), r("categories"))


def sales_rollup_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    r = lambda n: snapshot_rows(read_table(spark, base_dir, n), LAST)
    return reports.sales_rollup_geography(_final_sales(spark, base_dir), r("stores"), r("regions"),
                                          r("countries"))


def category_sales_by_calendar_month(spark: SparkSession, base_dir: str) -> DataFrame:
    r = lambda n: snapshot_rows(read_table(spark, base_dir, n), LAST)
    return reports.category_sales_by_calendar_month(_final_sales(spark, base_dir), r("products"),
                                                    r("subcategories"), r("categories"))


def discount_share_by_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    r = lambda n: snapshot_rows(read_table(spark, base_dir, n), LAST)
    return reports.discount_share_by_category_month(_final_sales(spark, base_dir), r("products"),
                                                    r("subcategories"), r("categories"))


def approx_amount_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    r = lambda n: snapshot_rows(read_table(spark, base_dir, n), LAST)
    return reports.approx_amount_quantiles(_final_sales(spark, base_dir), r("products"),
                                           r("subcategories"), r("categories"))


def approx_distinct_customers_by_store_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_customers(_final_sales(spark, base_dir))


def sample_sales_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sample_by_key(_final_sales(spark, base_dir), "id", SAMPLE_FRACTION, SAMPLE_SEED) \
        .drop("first_extracted_at")


def top_products_per_store_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_products_per_store_month(_final_sales(spark, base_dir))


def product_hierarchy_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    r = lambda n: snapshot_rows(read_table(spark, base_dir, n), LAST)
    return reports.product_hierarchy_paths(r("products"), r("subcategories"), r("categories"))


def customer_purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_purchase_summary(_final_sales(spark, base_dir))


def duplicate_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_purchases(read_table(spark, base_dir, "purchases"))


def late_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_purchases(read_table(spark, base_dir, "purchases"))


def sales_with_customer_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sales_with_customer_snapshot(_final_sales(spark, base_dir),
                                                read_table(spark, base_dir, "customers"))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(_final_sales(spark, base_dir))


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.snapshot_diff(read_table(spark, base_dir, "customers"), CUSTOMER)


def dimension_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps = {d.source: read_table(spark, base_dir, d.source) for d in DIMENSIONS}
    return reports.dimension_change_log(snaps)


def snapshot_at_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.snapshot_at_date(read_table(spark, base_dir, "purchases"), THIRD)


def row_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.row_fingerprint_changes(read_table(spark, base_dir, "customers"), CUSTOMER, SECOND, THIRD)


def ordered_string_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfwise.operators.aggregates import ordered_string_agg as agg
    products = snapshot_rows(read_table(spark, base_dir, "products"), LAST)
    return agg(products, "subcategory_id", "id").select(
        "subcategory_id", F.col("joined").alias("product_ids"), F.col("n").cast("long").alias("n_products"))


def match_ignore_case(spark: SparkSession, base_dir: str) -> DataFrame:
    stores = snapshot_rows(read_table(spark, base_dir, "stores"), LAST)
    return stores.filter(equals_ignore_case("store_desc", STORE_NAME)).select("id", "store_desc")


# -- calendars -------------------------------------------------------------
def _purchases(spark, base_dir):
    return read_table(spark, base_dir, "purchases").select("transaction_time")


def calendar_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendars.calendar_year(_purchases(spark, base_dir), as_timestamp(LAST))


def calendar_half_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendars.calendar_half_year(_purchases(spark, base_dir), as_timestamp(LAST))


def calendar_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendars.calendar_quarter(_purchases(spark, base_dir), as_timestamp(LAST))


def calendar_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendars.calendar_month(_purchases(spark, base_dir))


def calendar_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendars.calendar_day(_purchases(spark, base_dir))


# -- constraint audits of the last snapshot --------------------------------
def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _source_snapshots(spark, base_dir)
    out = None
    for t in quality.SOURCE_TABLES:
        part = quality.check_primary_key(src[t], t)
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "id_value", F.col("rows").cast("long"))


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _source_snapshots(spark, base_dir)
    out = None
    for child, col, parent in quality.FOREIGN_KEYS:
        part = quality.check_foreign_key(src[child], child, col, src[parent])
        out = part if out is None else out.unionByName(part)
    return out.select("child_table", "child_column", "missing_id", F.col("rows").cast("long"))


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _source_snapshots(spark, base_dir)
    out = None
    for t in quality.SOURCE_TABLES:
        required = ("id",) + quality.REQUIRED.get(t, ())
        part = quality.check_not_null(src[t].select(*quality.SOURCE_COLUMNS[t]), t, required)
        out = part if out is None else out.unionByName(part)
    return out


def check_value_fits(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _source_snapshots(spark, base_dir)
    out = None
    for t in quality.SOURCE_TABLES:
        part = quality.check_value_fits(src[t], t, quality.text_limits(t), quality.money_columns(t))
        out = part if out is None else out.unionByName(part)
    return out


def audit_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation of the last snapshot's sources; key and required-column
    violations are the ones that stop a load."""
    return quality.audit(_source_snapshots(spark, base_dir)).select(
        "check", "table_name", "column_name", "id_value", F.col("count").cast("long"))


# -- snapshot files --------------------------------------------------------
def extract_source_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the eight source tables of the last snapshot as CSV folders."""
    from shelfwise.plans.exports import extract_snapshot, source_tables
    return extract_snapshot(spark, source_tables(spark, base_dir, LAST), new_work_dir(spark, "export"))


def monthly_sales_first_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly sales aggregate right after a first load into an empty warehouse.

    One run: all seven dimensions and the sales fact from the earliest
    snapshot, then the star join and the monthly sums (years pooled).
    """
    wh = Warehouse(spark, new_work_dir(spark, "first-load"))
    wh.load(_sources(spark, base_dir), FIRST, None, publish=False)
    return monthly_sales(_wide(wh))


def fact_partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and totals of each year-month partition of the sales fact, and how
    many of them the last run appended (late sales land in old partitions)."""
    wh = warehouse_for(spark, base_dir)
    last = load_timestamp(as_timestamp(wh.last_run))
    return wh.fact().groupBy(F.year("transaction_time").alias("year"),
                             F.month("transaction_time").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("qty").cast("long").alias("total_qty"),
        F.sum("amt").cast("decimal(30,2)").alias("total_amt"),
        F.sum("dscnt").cast("decimal(30,2)").alias("total_dscnt"),
        F.count_if(F.col("row_insrt_tms") == last).alias("loaded_by_last_run"))


def customer_history_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer version with the interval it was current: valid_from is its
    insert time and valid_to its close time (NULL while open), for point-in-time
    joins of sales to the version in effect."""
    wh = warehouse_for(spark, base_dir)
    dim = wh.dimension(wh.last_run, "customer")
    return dim.select(
        "customer_ky", "customer_id", *CUSTOMER.attribute_columns,
        F.col("row_insrt_tms").alias("valid_from"),
        F.when(F.col("open_close_cd") == "N", F.col("row_updt_tms")).alias("valid_to"),
        (F.col("open_close_cd") == "Y").alias("is_current"))


def sales_with_customer_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loaded sale with the customer version in effect when it happened.

    The number of sales whose customer had no version yet is observed as
    ``sales_before_customer`` while the rows are computed.
    """
    wh = warehouse_for(spark, base_dir)
    sales = wh.fact().select("sls_id", "transaction_time", "qty", "amt", CUSTOMER.key)
    found = facts_with_version(sales, wh.dimension(wh.last_run, "customer"), CUSTOMER,
                               counted=Observation("sales_before_customer"))
    return found.select("sls_id", "transaction_time", "qty", "amt", "version_state", "customer_id", "version_ky",
                        *CUSTOMER.attribute_columns, "valid_from", "valid_to")


def create_warehouse_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """An empty warehouse with filled calendars: its tables, their columns and rows."""
    root = new_work_dir(spark, "warehouse")
    name = root.rsplit("/", 1)[-1].replace("-", "_")
    create_layers(spark, root, name)
    fill_calendars(spark, name, _purchases(spark, base_dir), as_timestamp(LAST))
    counts = []
    for layer, tables in layer_tables().items():
        for table, schema in tables.items():
            rows = spark.table(layer_table(name, layer, table))
            counts.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                F.lit(",".join(rows.columns).lower()).alias("column_names"), "rows"))
    return functools.reduce(DataFrame.unionByName, counts)


def reconcile_source_to_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month by month, the edits that the fact ignores and the sales that it lacks."""
    return reports.source_against_fact(read_table(spark, base_dir, "purchases"), warehouse_for(spark, base_dir).fact())


def category_sales_restated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales per category, as classified when sold and as classified now."""
    return reports.category_sales_restated(*(
        read_table(spark, base_dir, name) for name in ("purchases", "products", "subcategories", "categories")))


def apply_sale_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loaded sale that the source edited later, with its values before and after the correction.

    The corrected tables belong to a warehouse of this call, which shares all others
    with the loaded one.
    """
    wh = Warehouse(spark, new_work_dir(spark, "corrected"), warehouse_for(spark, base_dir).reused)
    return correct_sales(wh, read_table(spark, base_dir, "purchases"), CORRECTED_AT)


def also_bought_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product, the ten others that most of its customers also bought."""
    return also_bought(_final_sales(spark, base_dir))


def forecast_category_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """The demand of each category in the 13 weeks after the first snapshot, and what was then sold."""
    r = lambda n: snapshot_rows(read_table(spark, base_dir, n), FIRST)
    return forecast_demand(_final_sales(spark, base_dir), r("products"), r("subcategories"), r("categories"), FORECAST_START)
