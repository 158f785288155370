"""Point-in-time lookups and the reconciliation of source and warehouse, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Observation

from shelfwise.model import CUSTOMER
from shelfwise.operators.history import facts_with_version
from shelfwise.plans import jobs
from shelfwise.plans.warehouse import warehouse_for

from conftest import data_dir


def day(n):
    return dt.datetime(2024, 1, n)


def test_each_state_of_a_version(spark):
    # A made-up customer whose history has a gap: versions from 5 to 10 and from 15 on.
    dim = spark.createDataFrame(
        [(1, 7, "a", None, "b", "c", "N", day(5), day(10)), (2, 7, "a2", None, "b", "c", "Y", day(15), day(15)),
         (3, 8, "x", None, "y", "z", "Y", day(5), day(5))], CUSTOMER.schema())
    times = [(1, day(4)), (1, day(5)), (2, day(9)), (2, day(10)), (1, day(15)), (1, day(30)), (None, day(9)), (None, None), (3, None), (3, day(6))]
    facts = spark.createDataFrame([(i, key, at) for i, (key, at) in enumerate(times)], "sls_id long, customer_ky long, transaction_time timestamp_ntz")
    counted = Observation()
    found = sorted(facts_with_version(facts, dim, CUSTOMER, counted=counted).collect())
    assert [row.version_state for row in found] == [
        "not_yet", "in_effect", "in_effect", "gap", "in_effect", "in_effect", "anonymous", "anonymous", "no_time", "in_effect"]
    assert [row.version_ky for row in found] == [None, 1, 1, None, 2, 2, None, None, None, 3]
    assert [row.customer_id for row in found] == [7] * 6 + [None] * 2 + [8] * 2
    assert counted.get == {"not_yet": 1}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sales_with_customer_version_equals_a_search_per_sale(spark, scale):
    base = data_dir(scale)
    wh = warehouse_for(spark, base)
    versions = wh.dimension(wh.last_run, "customer").collect()
    owner, history = {v.customer_ky: v.customer_id for v in versions}, defaultdict(list)
    for v in versions:
        history[v.customer_id].append(v)
    found = {row.sls_id: row for row in jobs.sales_with_customer_version(spark, base).collect()}
    sales = wh.fact().collect()
    assert len(found) == len(sales)
    for sale in sales:
        row, at = found[sale.sls_id], sale.transaction_time
        own = history[owner.get(sale.customer_ky)] if sale.customer_ky is not None else []
        now = [v for v in own if at and v.row_insrt_tms <= at and (v.open_close_cd == "Y" or at < v.row_updt_tms)]
        state = ("anonymous" if sale.customer_ky is None else "no_time" if at is None else "in_effect" if now
                 else "not_yet" if at < min(v.row_insrt_tms for v in own) else "gap")
        assert (row.version_state, row.customer_id, row.qty, row.amt) == (state, owner.get(sale.customer_ky), sale.qty, sale.amt)
        assert row.version_ky == (now[0].customer_ky if now else None)
        assert row.customer_addr == (now[0].customer_addr if now else None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_source_and_warehouse_add_up(spark, scale):
    base = data_dir(scale)
    latest = {}
    for row in spark.read.parquet(f"{base}/purchases.parquet").collect():
        rest = [row[c] for c in ("store_id", "product_id", "customer_id", "transaction_time", "quantity", "amount", "discount")]
        order = (dt.datetime(2100, 1, 1) - row.extracted_at, [(v is not None, v) for v in rest])
        if row.id not in latest or order < latest[row.id][0]:
            latest[row.id] = (order, row)
    fact = {row.sls_id: row for row in warehouse_for(spark, base).fact().collect()}
    expected = defaultdict(lambda: [0, Decimal(0)] * 4)
    for key, (_, row) in latest.items():
        month = row.transaction_time and row.transaction_time.year * 100 + row.transaction_time.month
        own, amount, loaded = expected[month], row.amount or 0, fact.get(key)
        adds = [1, amount, 0, 0, 0, 0, 1, amount]
        if loaded:
            edited = (row.quantity, row.amount, row.discount) != (loaded.qty, loaded.amt, loaded.dscnt)
            adds = [1, amount, 1, loaded.amt or 0, int(edited), amount - (loaded.amt or 0), 0, 0]
        expected[month] = [a + b for a, b in zip(own, adds)]
    found = {row.month_ky: list(row[1:]) for row in jobs.reconcile_source_to_warehouse(spark, base).collect()}
    assert found == expected
    assert sum(values[4] for values in found.values()) > 0


def test_an_empty_warehouse_has_all_layers_and_filled_calendars(spark):
    base = data_dir("sf0.001")
    found = {(row.layer, row.table_name): row for row in jobs.create_warehouse_layers(spark, base).collect()}
    assert len(found) == 35
    calendars = {name: getattr(jobs, f"calendar_{name}")(spark, base) for name in ("year", "half_year", "quarter", "month", "day")}
    for (layer, table), row in found.items():
        assert row.rows == (calendars[table].count() if table in calendars else 0)
        if table in calendars:
            assert row.column_names == ",".join(calendars[table].columns)
    assert found["staging", "sales"].column_names == "id,store_id,product_id,customer_id,transaction_time,quantity,amount,discount"
