"""Approximate reports and the sample, measured against exact computations."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import jobs, reports
from shelfwise.sources.snapshots import read_table, snapshot_rows

from conftest import data_dir

BASE = "sf0.01"


@pytest.fixture(scope="module")
def sales(spark):
    return reports.final_sales(read_table(spark, data_dir(BASE), "purchases")).cache()


def test_distinct_customer_estimates_are_close(spark, sales):
    key = (F.year("transaction_time") * 100 + F.month("transaction_time")).cast("int").alias("month_ky")
    exact = {(r["store_id"], r["month_ky"]): r["n"] for r in
             sales.groupBy("store_id", key).agg(F.countDistinct("customer_id").alias("n")).collect()}
    est = {(r["store_id"], r["month_ky"]): r["customers_est"] for r in
           jobs.approx_distinct_customers_by_store_month(spark, data_dir(BASE)).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - n) / n if n else float(est[k] != 0) for k, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_amounts_of_the_right_rank(spark, sales):
    base = data_dir(BASE)
    r = lambda n: snapshot_rows(read_table(spark, base, n), "2024-01-01")
    wide = reports.sales_with_category(sales, r("products"), r("subcategories"), r("categories"))
    amounts = {}
    for row in wide.select("category_id", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(row["category_id"], []).append(row["a"])
    got = jobs.approx_amount_quantiles_by_category(spark, base).collect()
    assert {g["category_id"] for g in got} == set(amounts)
    for g in got:
        values = sorted(amounts[g["category_id"]])
        n = len(values)
        assert g["n"] == n
        for q, v in ((0.5, g["p50"]), (0.9, g["p90"]), (0.99, g["p99"])):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, "an estimate must be an amount of the group"
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_near_one_percent_per_store(spark, sales):
    a = jobs.sample_sales_by_store(spark, data_dir(BASE))
    b = jobs.sample_sales_by_store(spark, data_dir(BASE))
    ids_a = [r["id"] for r in a.collect()]
    assert len(ids_a) == len(set(ids_a))
    assert set(ids_a) == {r["id"] for r in b.collect()}
    assert a.exceptAll(sales.drop("first_extracted_at").select(*a.columns)).count() == 0
    kept = {r["store_id"]: r["c"] for r in a.groupBy("store_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    for r in sales.groupBy("store_id").agg(F.count(F.lit(1)).alias("n")).collect():
        expected = 0.01 * r["n"]
        assert abs(kept.get(r["store_id"], 0) - expected) <= 4 * math.sqrt(expected) + 1
