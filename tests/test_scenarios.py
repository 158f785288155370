"""Hand-written cases for the dimension, key, fact and publish rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.model import CUSTOMER, DIMENSIONS, PRODUCT, SUBCATEGORY
from shelfwise.operators import quality
from shelfwise.operators.aggregates import monthly_sales
from shelfwise.operators.dimensions import resolve_snapshot, scd1_overwrite, soft_delete, sync_type1, sync_type2
from shelfwise.operators.keys import assign_surrogate_keys
from shelfwise.operators.publish import publish_new_rows, publish_upsert
from shelfwise.plans.warehouse import Sources, Warehouse

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 1, 2)
T3 = dt.datetime(2024, 1, 3)

SNAP_SCHEMAS = {
    "countries": "id bigint, country_desc string, snapshot_date date",
    "regions": "id bigint, country_id bigint, region_desc string, snapshot_date date",
    "stores": "id bigint, region_id bigint, store_desc string, snapshot_date date",
    "categories": "id bigint, category_desc string, snapshot_date date",
    "subcategories": "id bigint, category_id bigint, subcategory_desc string, snapshot_date date",
    "products": "id bigint, subcategory_id bigint, product_desc string, snapshot_date date",
    "customers": ("id bigint, customer_first_name string, customer_middle_name string, "
                  "customer_last_name string, customer_address string, snapshot_date date"),
}
PURCHASES = ("id bigint, store_id bigint, product_id bigint, customer_id bigint, transaction_time timestamp_ntz, "
             "quantity bigint, amount decimal(20,2), discount decimal(20,2), extracted_at timestamp_ntz")


def customers(spark, rows):
    snap = spark.createDataFrame(rows, "id bigint, customer_first_name string, customer_middle_name string, "
                                       "customer_last_name string, customer_address string")
    return resolve_snapshot(snap, CUSTOMER)


def dim_rows(df, spec):
    return sorted((tuple(r[c] for c in spec.columns) for r in df.collect()), key=repr)


def test_type2_first_load_numbers_ids_in_order(spark):
    empty = spark.createDataFrame([], CUSTOMER.schema())
    snap = customers(spark, [(30, "C", None, "Z", "x"), (10, "A", "M", "X", "y"), (20, "B", None, None, None)])
    out = sync_type2(empty, snap, CUSTOMER, T1, 0)
    assert [(r["customer_id"], r["customer_ky"]) for r in out.orderBy("customer_ky").collect()] == \
        [(10, 1), (20, 2), (30, 3)]
    assert {r["open_close_cd"] for r in out.collect()} == {"Y"}


def test_null_shift_between_columns_is_a_change(spark):
    empty = spark.createDataFrame([], CUSTOMER.schema())
    first = sync_type2(empty, customers(spark, [(1, "F", "A", None, "x")]), CUSTOMER, T1, 0)
    second = sync_type2(first, customers(spark, [(1, "F", None, "A", "x")]), CUSTOMER, T2, 1)
    rows = dim_rows(second, CUSTOMER)
    assert len(rows) == 2
    closed = [r for r in rows if r[6] == "N"][0]
    opened = [r for r in rows if r[6] == "Y"][0]
    assert closed[0] == 1 and closed[8] == T2
    assert opened[0] == 2 and opened[3:6] == (None, "A", "x") and opened[7] == T2


def test_empty_string_differs_from_null(spark):
    empty = spark.createDataFrame([], CUSTOMER.schema())
    first = sync_type2(empty, customers(spark, [(1, "F", "", "L", "x")]), CUSTOMER, T1, 0)
    second = sync_type2(first, customers(spark, [(1, "F", None, "L", "x")]), CUSTOMER, T2, 1)
    assert second.count() == 2


def test_delete_then_return_gives_closed_and_open_version(spark):
    empty = spark.createDataFrame([], CUSTOMER.schema())
    d1 = sync_type2(empty, customers(spark, [(1, "A", None, "B", "x"), (2, "C", None, "D", "y")]), CUSTOMER, T1, 0)
    d2 = sync_type2(d1, customers(spark, [(2, "C", None, "D", "y")]), CUSTOMER, T2, 2)
    d3 = sync_type2(d2, customers(spark, [(1, "A", None, "B", "x"), (2, "C", None, "D", "y")]), CUSTOMER, T3, 2)
    rows = [r for r in dim_rows(d3, CUSTOMER) if r[1] == 1]
    assert sorted((r[0], r[6], r[7], r[8]) for r in rows) == [(1, "N", T1, T2), (3, "Y", T3, T3)]


def test_still_deleted_keeps_first_close_time(spark):
    empty = spark.createDataFrame([], CUSTOMER.schema())
    d1 = sync_type2(empty, customers(spark, [(1, "A", None, "B", "x")]), CUSTOMER, T1, 0)
    d2 = sync_type2(d1, customers(spark, []), CUSTOMER, T2, 1)
    d3 = sync_type2(d2, customers(spark, []), CUSTOMER, T3, 1)
    assert dim_rows(d3, CUSTOMER) == [(1, 1, "A", None, "B", "x", "N", T1, T2)]


def test_soft_delete_of_empty_snapshot_closes_every_open_row(spark):
    empty = spark.createDataFrame([], CUSTOMER.schema())
    d1 = sync_type2(empty, customers(spark, [(1, "A", None, "B", "x"), (2, "C", None, "D", "y")]), CUSTOMER, T1, 0)
    out = soft_delete(d1, spark.createDataFrame([], "id bigint"), CUSTOMER, T2)
    assert {(r["open_close_cd"], r["row_updt_tms"]) for r in out.collect()} == {("N", T2)}


def test_surrogate_keys_put_new_members_before_new_versions(spark):
    rows = spark.createDataFrame([(5, True), (9, False), (2, True), (7, False)], "id bigint, v boolean")
    out = assign_surrogate_keys(rows, "id", "k", 100, "v", bucket_width=4)
    assert sorted((r["id"], r["k"]) for r in out.collect()) == [(2, 103), (5, 104), (7, 101), (9, 102)]


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("id"), (F.col("id") % 3 == 0).alias("v"))
    a = {(r["id"], r["k"]) for r in assign_surrogate_keys(rows.repartition(1), "id", "k", 0, "v", 64).collect()}
    b = {(r["id"], r["k"]) for r in assign_surrogate_keys(rows.repartition(13), "id", "k", 0, "v", 64).collect()}
    assert a == b
    assert sorted(k for _, k in a) == list(range(1, 5001))


def _subcategories(spark):
    sub = spark.createDataFrame([
        (1, 10, None, "s1", "Y", T1, T1), (2, 20, None, "s2", "Y", T1, T1)], SUBCATEGORY.schema())
    return sub


def _products(spark, rows):
    snap = spark.createDataFrame(rows, "id bigint, subcategory_id bigint, product_desc string")
    return snap


def test_type1_overwrites_move_and_sees_no_change_next_run(spark):
    sub = _subcategories(spark)
    empty = spark.createDataFrame([], PRODUCT.schema())
    s1 = resolve_snapshot(_products(spark, [(100, 10, "p"), (101, 10, "q")]), PRODUCT, sub, SUBCATEGORY)
    d1 = sync_type1(empty, s1, PRODUCT, T1, 0, sub, SUBCATEGORY)
    s2 = resolve_snapshot(_products(spark, [(100, 20, "p"), (101, 10, "q2")]), PRODUCT, sub, SUBCATEGORY)
    d2 = sync_type1(d1, s2, PRODUCT, T2, 2, sub, SUBCATEGORY)
    rows = {r["pdt_id"]: r for r in d2.collect()}
    assert rows[100]["sub_ctgry_ky"] == 2 and rows[100]["row_updt_tms"] == T2 and rows[100]["pdt_ky"] == 1
    assert rows[101]["pdt_desc"] == "q2" and rows[101]["row_insrt_tms"] == T1
    d3 = sync_type1(d2, s2, PRODUCT, T3, 2, sub, SUBCATEGORY)
    assert dim_rows(d3, PRODUCT) == dim_rows(d2, PRODUCT)


def test_type1_missing_member_stays_open_and_unknown_parent_is_held(spark):
    sub = _subcategories(spark)
    empty = spark.createDataFrame([], PRODUCT.schema())
    d1 = sync_type1(empty, resolve_snapshot(_products(spark, [(100, 10, "p")]), PRODUCT, sub, SUBCATEGORY),
                    PRODUCT, T1, 0, sub, SUBCATEGORY)
    s2 = resolve_snapshot(_products(spark, [(101, 99, "new with unknown parent")]), PRODUCT, sub, SUBCATEGORY)
    d2 = sync_type1(d1, s2, PRODUCT, T2, 1, sub, SUBCATEGORY)
    assert dim_rows(d2, PRODUCT) == dim_rows(d1, PRODUCT)
    assert [r["_held"] for r in s2.collect()] == [True]


def test_scd1_overwrite_leaves_new_ids_alone(spark):
    sub = _subcategories(spark)
    empty = spark.createDataFrame([], PRODUCT.schema())
    d1 = sync_type1(empty, resolve_snapshot(_products(spark, [(100, 10, "p")]), PRODUCT, sub, SUBCATEGORY),
                    PRODUCT, T1, 0, sub, SUBCATEGORY)
    s2 = resolve_snapshot(_products(spark, [(100, 10, "p "), (200, 10, "x")]), PRODUCT, sub, SUBCATEGORY)
    out = scd1_overwrite(d1, s2, PRODUCT, T2, sub, SUBCATEGORY)
    assert dim_rows(out, PRODUCT) == [(1, 100, 1, "p ", "Y", T1, T2)]


def test_publish_new_rows_keeps_published_rows_and_upsert_closes_them(spark):
    target = spark.createDataFrame([(1, 5, "A", None, "B", "x", "Y", T1, T1)], CUSTOMER.schema())
    working = spark.createDataFrame([(1, 5, "A", None, "B", "x", "N", T1, T2),
                                     (2, 5, "A", None, "B", "y", "Y", T2, T2)], CUSTOMER.schema())
    reordered = working.select(*reversed(working.columns))
    inserted = {tuple(r[c] for c in CUSTOMER.columns) for r in publish_new_rows(target, reordered, "customer_ky").collect()}
    assert inserted == {(1, 5, "A", None, "B", "x", "Y", T1, T1), (2, 5, "A", None, "B", "y", "Y", T2, T2)}
    upserted = {tuple(r[c] for c in CUSTOMER.columns) for r in publish_upsert(target, reordered, "customer_ky").collect()}
    assert upserted == {(1, 5, "A", None, "B", "x", "N", T1, T2), (2, 5, "A", None, "B", "y", "Y", T2, T2)}


def test_month_grain_pools_years_by_default(spark):
    wide = spark.createDataFrame([
        (1, 1, 1, dt.datetime(2022, 12, 5), 2, Decimal("60000000.00"), None),
        (1, 1, 1, dt.datetime(2023, 12, 5), 3, Decimal("60000000.00"), Decimal("1.00")),
    ], "pdt_ky bigint, locn_ky bigint, ctgry_ky bigint, transaction_time timestamp_ntz, qty bigint, "
       "amt decimal(20,2), dscnt decimal(20,2)")
    pooled = monthly_sales(wide).collect()
    assert len(pooled) == 1 and pooled[0]["total_amt"] == Decimal("120000000.00") and pooled[0]["total_qty"] == 5
    assert pooled[0]["total_dscnt"] == Decimal("1.00")
    split = monthly_sales(wide, "year_month").orderBy("month_ky").collect()
    assert [(r["month_ky"], r["total_dscnt"]) for r in split] == [(202212, None), (202312, Decimal("1.00"))]


def _sources(spark, snaps, purchases):
    frames = {}
    for name, schema in SNAP_SCHEMAS.items():
        frames[name] = spark.createDataFrame(snaps.get(name, []), schema)
    return Sources(frames, spark.createDataFrame(purchases, PURCHASES))


def _day(d):
    return dt.date.fromisoformat(d)


def test_warehouse_runs_rekey_children_and_resolve_fact_keys(spark, scratch):
    d1, d2 = _day("2024-01-01"), _day("2024-01-02")
    snaps = {
        "countries": [(1, "Land", d1), (1, "Land renamed", d2), (2, "Other", d2)],
        "regions": [(10, 1, "North", d1), (10, 1, "North", d2)],
        "stores": [(100, 10, "Shop", d1), (100, 10, "Shop", d2), (101, 77, "Orphan", d2)],
        "categories": [(5, "Food", d1), (5, "Food", d2)],
        "subcategories": [(50, 5, "Fruit", d1), (50, 5, "Fruit", d2)],
        "products": [(500, 50, "Apple", d1), (500, 50, "Apple", d2)],
        "customers": [(7, "Ann", None, "Lee", "Town", d1), (7, "Ann", None, "Lee", "City", d2)],
    }
    ts = dt.datetime
    purchases = [
        (1, 100, 500, 7, ts(2023, 12, 30, 10), 1, Decimal("2.00"), None, ts(2023, 12, 31, 2)),
        (2, 100, 500, None, ts(2023, 12, 30, 11), 2, Decimal("4.00"), Decimal("0.10"), ts(2023, 12, 31, 2)),
        (2, 100, 500, None, ts(2023, 12, 30, 11), 3, Decimal("6.00"), Decimal("0.10"), ts(2024, 1, 2, 2)),
        (3, 100, 500, 7, ts(2024, 1, 1, 10), 1, Decimal("2.00"), None, ts(2024, 1, 2, 2)),
        (4, 101, 500, 7, ts(2024, 1, 1, 12), 1, Decimal("2.00"), None, ts(2024, 1, 2, 2)),
    ]
    wh = Warehouse(spark, scratch)
    wh.replay(_sources(spark, snaps, purchases), ["2024-01-01", "2024-01-02"])
    regions = wh.dimension(d2, "region").collect()
    countries = {r["cntry_ky"]: r for r in wh.dimension(d2, "country").collect()}
    assert len(regions) == 1
    # The region follows its country's new version without gaining a version of its own.
    assert countries[regions[0]["cntry_ky"]]["cntry_desc"] == "Land renamed"
    assert regions[0]["row_updt_tms"] == ts(2024, 1, 1)
    fact = {r["sls_id"]: r for r in wh.fact().collect()}
    cust = {r["customer_ky"]: r for r in wh.dimension(d2, "customer").collect()}
    assert cust[fact[1]["customer_ky"]]["customer_addr"] == "Town"
    assert cust[fact[3]["customer_ky"]]["customer_addr"] == "City"
    assert fact[2]["customer_ky"] is None and fact[2]["qty"] == 2
    assert 4 not in fact
    held = {(r["table_name"], r["id_value"], r["reason"]) for r in wh.held(d2).collect()}
    assert held == {("store", 101, "parent"), ("sales", 4, "store")}


def test_repeated_snapshot_id_stops_the_load(spark, scratch):
    d1 = _day("2024-01-01")
    snaps = {"countries": [(1, "Land", d1), (1, "Land again", d1)]}
    wh = Warehouse(spark, scratch)
    with pytest.raises(quality.AuditFailed):
        wh.load(_sources(spark, snaps, []), d1, None)


def test_value_fits_reports_long_text_and_large_money(spark):
    df = spark.createDataFrame([(1, "a" * 21), (2, "short"), (3, None)], "id bigint, customer_address string")
    out = quality.check_value_fits(df, "customers", {"customer_address": 20}).collect()
    assert [(r["id_value"], r["value_length"]) for r in out] == [(1, 21)]
    money = spark.createDataFrame([(1, Decimal("100000000.00")), (2, Decimal("99999999.99")), (3, None)],
                                  "id bigint, amount decimal(20,2)")
    big = quality.check_value_fits(money, "sales", {}, ["amount"]).collect()
    assert [(r["id_value"], r["value_length"]) for r in big] == [(1, None)]


def test_every_dimension_spec_has_unique_columns():
    for spec in DIMENSIONS:
        assert len(spec.columns) == len(set(spec.columns))


def test_held_back_rows_report_reason_and_first_held_run(spark, scratch):
    from shelfwise.plans import jobs
    dates = [_day(d) for d in ("2023-10-01", "2023-11-01", "2023-12-01", "2024-01-01")]
    every = lambda *row: [row + (d,) for d in dates]
    snaps = {
        "countries": every(1, "Land"),
        "regions": every(10, 1, "North") + every(11, 9, "Nowhere"),
        "stores": every(100, 10, "Shop") + every(101, 11, "Lost shop"),
        "categories": every(1, "Food"),
        "subcategories": every(20, 1, "Fruit"),
        "products": every(200, 20, "Apple") + [(201, sub, "Pear", d) for sub, d in zip((20, 99, 20, 99), dates)],
        "customers": every(5, "Ann", None, "Lee", "Town"),
    }
    ts = dt.datetime
    purchases = [
        (1, 100, 200, 5, ts(2023, 9, 29, 10), 1, Decimal("1.00"), None, ts(2023, 9, 30, 2)),
        (2, 101, 200, 5, ts(2023, 9, 29, 11), 1, Decimal("1.00"), None, ts(2023, 9, 30, 2)),
        (3, 100, 999, None, ts(2023, 11, 14, 9), 1, Decimal("1.00"), None, ts(2023, 11, 15, 2)),
    ]
    src = _sources(spark, snaps, purchases)
    for name, df in src.snapshots.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    src.purchases.write.parquet(f"{scratch}/purchases.parquet")
    got = {(r["table_name"], r["id_value"]): (r["reason"], r["first_held"])
           for r in jobs.held_back_rows(spark, scratch).collect()}
    assert got == {
        ("region", 11): ("parent", dates[0]),
        ("store", 101): ("parent", dates[0]),
        ("sales", 2): ("store", dates[0]),
        ("sales", 3): ("product", dates[2]),
        ("product", 201): ("parent", dates[3]),
    }
