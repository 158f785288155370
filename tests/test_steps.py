"""Single steps of a load and the star join, against plain Python over the same stored tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.model import CUSTOMER
from shelfwise.plans import jobs
from shelfwise.plans.warehouse import warehouse_for

from conftest import data_dir

BASE = "sf0.001"
SECOND, THIRD = dt.date(2023, 11, 1), dt.date(2023, 12, 1)
AT = dt.datetime(2023, 12, 1)
ATTRIBUTES = [source for source, _ in CUSTOMER.attributes]


@pytest.fixture(scope="module")
def wh(spark):
    return warehouse_for(spark, data_dir(BASE))


@pytest.fixture(scope="module")
def before(wh):
    """The customer versions after the second run."""
    return [tuple(row) for row in wh.dimension(SECOND, "customer").collect()]


@pytest.fixture(scope="module")
def snapshot(spark):
    """The customers' attributes in the third snapshot."""
    rows = spark.read.parquet(f"{data_dir(BASE)}/customers.parquet").filter(f"snapshot_date = date'{THIRD}'").collect()
    return {row.id: tuple(row[c] for c in ATTRIBUTES) for row in rows}


def found(df):
    return sorted(map(str, map(tuple, df.select(*CUSTOMER.columns).collect())))


def test_only_ids_never_held_are_inserted(spark, before, snapshot):
    top, held = max(row[0] for row in before), {row[1] for row in before}
    new = [(top + n, i, *snapshot[i], "Y", AT, AT) for n, i in enumerate(sorted(set(snapshot) - held), 1)]
    assert new
    assert found(jobs.insert_new_members(spark, data_dir(BASE))) == sorted(map(str, before + new))


def test_changed_versions_are_closed_and_opened_anew(spark, before, snapshot):
    top, expected = max(row[0] for row in before), []
    changed = sorted(row[1] for row in before if row[6] == "Y" and row[1] in snapshot and row[2:6] != snapshot[row[1]])
    assert changed
    for row in before:
        closes = row[6] == "Y" and row[1] in changed
        expected.append((*row[:6], "N", row[7], AT) if closes else row)
    expected += [(top + n, i, *snapshot[i], "Y", AT, AT) for n, i in enumerate(changed, 1)]
    assert found(jobs.scd2_version(spark, data_dir(BASE))) == sorted(map(str, expected))


def test_star_join_and_the_totals_that_it_drops(spark, wh):
    dims = {name: {row[0]: row for row in wh.dimension(wh.last_run, name).collect()} for name in ("store", "product", "subcategory", "category")}
    expected, totals, dropped = {}, [Decimal(0)] * 3, [Decimal(0)] * 3
    for sale in wh.fact().collect():
        store, product = dims["store"].get(sale.locn_ky), dims["product"].get(sale.pdt_ky)
        sub = product and dims["subcategory"].get(product.sub_ctgry_ky)
        category = sub and dims["category"].get(sub.ctgry_ky)
        measures = [Decimal(value or 0) for value in (sale.qty, sale.amt, sale.dscnt)]
        totals = [a + b for a, b in zip(totals, measures)]
        if store and category:
            expected[sale.sls_id] = (store.locn_id, product.pdt_id, sub.sub_ctgry_id, category.ctgry_id, category.ctgry_desc)
        else:
            dropped = [a + b for a, b in zip(dropped, measures)]
    rows = jobs.star_join_sales(spark, data_dir(BASE)).collect()
    assert len(rows) == len(expected)
    assert {row.sls_id: (row.locn_id, row.pdt_id, row.sub_ctgry_id, row.ctgry_id, row.ctgry_desc) for row in rows} == expected
    report = {row.measure: row for row in jobs.reconcile_aggregate_totals(spark, data_dir(BASE)).collect()}
    for name, total, lost in zip(("qty", "amt", "dscnt"), totals, dropped):
        assert (report[name].fact_total, report[name].dropped_total) == (total, lost)
        assert report[name].aggregate_total == total - lost
        assert report[name].dropped_sales == wh.fact().count() - len(expected)
