"""Physical plans of the jobs: no Cartesian products, nested-loop joins or Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from shelfwise.plans import jobs

from conftest import data_dir

JOBS = [
    "load_first_snapshot", "load_warehouse_history", "replay_customer_dimension", "replay_sales_fact",
    "held_back_rows", "star_join_sales", "refresh_monthly_sales", "monthly_sales_year_month",
    "reconcile_aggregate_totals", "publish_warehouse", "rekey_hierarchy", "customer_version_as_of",
    "assign_surrogate_keys", "insert_new_members", "scd2_version", "soft_delete", "sync_type2",
    "scd1_overwrite", "sync_type1", "detect_changes", "missing_from_source", "unmatched_rows", "key_remap",
    "rekey_children", "append_facts", "monthly_sales_from_snapshot", "sales_rollup_geography",
    "category_sales_by_calendar_month", "discount_share_by_category_month",
    "approx_amount_quantiles_by_category", "approx_distinct_customers_by_store_month",
    "sample_sales_by_store", "top_products_per_store_month", "product_hierarchy_paths",
    "customer_purchase_summary", "duplicate_purchases", "late_purchases", "sales_with_customer_snapshot",
    "snapshot_diff", "dimension_change_log", "snapshot_at_date", "row_fingerprint", "ordered_string_agg",
    "match_ignore_case", "calendar_day", "check_primary_key", "check_foreign_key", "check_not_null",
    "check_value_fits", "audit_snapshot", "fact_partition_summary", "customer_history_intervals",
    "sales_with_customer_version", "create_warehouse_layers", "reconcile_source_to_warehouse", "category_sales_restated",
    "apply_sale_corrections", "also_bought_products", "forecast_category_demand",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cartesian_product_or_python(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert plan
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans a {word}"
