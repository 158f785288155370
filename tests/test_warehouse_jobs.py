"""Warehouse jobs against plain pandas computations over the same stored states."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from shelfwise.model import CUSTOMER
from shelfwise.plans import jobs
from shelfwise.plans.warehouse import warehouse_for

from conftest import data_dir

BASE = "sf0.001"
SECOND, THIRD, LAST = dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1)
ATTRS = CUSTOMER.attribute_columns


@pytest.fixture(scope="module")
def wh(spark):
    return warehouse_for(spark, data_dir(BASE))


@pytest.fixture(scope="module")
def snap3(spark):
    df = spark.read.parquet(f"{data_dir(BASE)}/customers.parquet").toPandas()
    df = df[df["snapshot_date"] == THIRD].rename(columns={
        "id": "customer_id", "customer_first_name": "customer_fst_nm", "customer_middle_name": "customer_mid_nm",
        "customer_last_name": "customer_lst_nm", "customer_address": "customer_addr"})
    return df.set_index("customer_id")


def _same(a, b):
    a = None if a is None or (isinstance(a, float) and pd.isna(a)) else a
    b = None if b is None or (isinstance(b, float) and pd.isna(b)) else b
    return a == b


def test_detect_changes_and_missing_ids(spark, wh, snap3):
    w = wh.dimension(SECOND, "customer").toPandas()
    open_rows = w[w["open_close_cd"] == "Y"].set_index("customer_id")
    want = {}
    for cid, row in open_rows.iterrows():
        if cid in snap3.index:
            cols = [c for c in ATTRS if not _same(row[c], snap3.loc[cid, c])]
            if cols:
                want[cid] = ",".join(cols)
    got = {r["customer_id"]: r["changed_columns"] for r in jobs.detect_changes(spark, data_dir(BASE)).collect()}
    assert got == want
    missing = {r["customer_id"] for r in jobs.missing_from_source(spark, data_dir(BASE)).collect()}
    assert missing == set(open_rows.index) - set(snap3.index)


def test_new_keys_are_the_keys_the_third_run_gave(spark, wh):
    got = {r["customer_id"]: (r["is_new_version"], r["customer_ky"])
           for r in jobs.assign_surrogate_keys(spark, data_dir(BASE)).collect()}
    w2 = wh.dimension(SECOND, "customer").toPandas()
    w3 = wh.dimension(THIRD, "customer").toPandas()
    t3 = pd.Timestamp(THIRD)
    inserted = w3[w3["row_insrt_tms"] == t3]
    assert set(got) == set(inserted["customer_id"])
    for _, r in inserted.iterrows():
        is_version = bool((w2["customer_id"] == r["customer_id"]).any())
        assert got[r["customer_id"]] == (is_version, r["customer_ky"])
    assert min(k for _, k in got.values()) > w2["customer_ky"].max()


def test_key_remap_lists_stale_category_keys(spark, wh):
    sub = wh.dimension(SECOND, "subcategory").toPandas()
    cat = wh.dimension(THIRD, "category").toPandas()
    newest = cat.groupby("ctgry_id")["ctgry_ky"].max()
    owner = cat.set_index("ctgry_ky")["ctgry_id"]
    want = set()
    for k in sub["ctgry_ky"].dropna().unique():
        cid = owner[int(k)]
        if newest[cid] != k:
            want.add((int(k), int(cid), int(newest[cid])))
    got = {tuple(r) for r in jobs.key_remap(spark, data_dir(BASE)).collect()}
    assert got == want


def test_publish_new_rows_and_upsert(spark, wh):
    target = wh.dimension(SECOND, "customer").toPandas().set_index("customer_ky")
    working = wh.dimension(THIRD, "customer").toPandas().set_index("customer_ky")
    inserted = {r["customer_ky"]: r for r in jobs.publish_new_rows(spark, data_dir(BASE)).collect()}
    assert set(inserted) == set(target.index) | set(working.index)
    for k in target.index:
        assert inserted[k]["open_close_cd"] == target.loc[k, "open_close_cd"]
    upserted = {r["customer_ky"]: r for r in jobs.publish_upsert(spark, data_dir(BASE)).collect()}
    for k in working.index:
        assert upserted[k]["open_close_cd"] == working.loc[k, "open_close_cd"]
    opens = [r["customer_id"] for r in upserted.values() if r["open_close_cd"] == "Y"]
    assert len(opens) == len(set(opens))


def test_customer_version_as_of(spark, wh):
    dim = wh.dimension(LAST, "customer").toPandas()
    t = pd.Timestamp(jobs.AS_OF_POINT)
    cur = dim[(dim["row_insrt_tms"] <= t) & ((dim["open_close_cd"] == "Y") | (dim["row_updt_tms"] > t))]
    got = {r["customer_id"]: r["row_insrt_tms"] for r in jobs.customer_version_as_of(spark, data_dir(BASE)).collect()}
    assert got == {r["customer_id"]: r["row_insrt_tms"].to_pydatetime() for _, r in cur.iterrows()}


def test_unmatched_rows_are_new_first_sent_sales(spark, wh):
    purchases = spark.read.parquet(f"{data_dir(BASE)}/purchases.parquet").toPandas()
    rows = purchases[purchases["extracted_at"] < pd.Timestamp(THIRD + dt.timedelta(days=1))]
    loaded = {r["sls_id"] for r in wh.fact(upto=SECOND).select("sls_id").collect()}
    want = set(rows["id"]) - loaded
    got = [r["id"] for r in jobs.unmatched_rows(spark, data_dir(BASE)).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_customer_intervals_do_not_overlap(spark, wh):
    rows = jobs.customer_history_intervals(spark, data_dir(BASE)).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["customer_id"], []).append(r)
    for versions in by_id.values():
        versions.sort(key=lambda r: r["valid_from"])
        assert sum(r["is_current"] for r in versions) <= 1
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] is not None and a["valid_to"] <= b["valid_from"]
