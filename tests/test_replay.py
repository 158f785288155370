"""The four-run warehouse replay against the plain-Python oracle, on the smallest tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.model import DIMENSIONS, FACT_COLUMNS, SNAPSHOT_DATES
from shelfwise.plans.warehouse import Sources, Warehouse

from brute_force import BruteWarehouse
from conftest import data_dir


def _norm(v):
    if isinstance(v, Decimal):
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, float) and v != v:
        return None
    return v


@pytest.fixture(scope="module")
def replayed(spark, tmp_path_factory):
    base = data_dir("sf0.001")
    root = str(tmp_path_factory.mktemp("warehouse"))
    wh = Warehouse(spark, root).replay(Sources.read(spark, base), SNAPSHOT_DATES)
    snaps = {d.source: spark.read.parquet(f"{base}/{d.source}.parquet").toPandas() for d in DIMENSIONS}
    purchases = spark.read.parquet(f"{base}/purchases.parquet").toPandas()
    brute = BruteWarehouse()
    for d in SNAPSHOT_DATES:
        brute.run(snaps, purchases, dt.date.fromisoformat(d))
    return wh, brute


@pytest.mark.parametrize("spec", DIMENSIONS, ids=[d.name for d in DIMENSIONS])
def test_dimension_matches_oracle(replayed, spec):
    wh, brute = replayed
    got = {tuple(r[c] for c in spec.columns) for r in wh.dimension(SNAPSHOT_DATES[-1], spec.name).collect()}
    want = {tuple(_norm(r.get(c)) for c in spec.columns) for r in brute.dims[spec.name]}
    assert got == want


def test_fact_matches_oracle(replayed):
    wh, brute = replayed
    got = {tuple(r[c] for c in FACT_COLUMNS) for r in wh.fact().collect()}
    want = {tuple(_norm(r[c]) for c in FACT_COLUMNS) for r in brute.fact.values()}
    assert got == want


def test_reports_match_oracle(replayed):
    wh, brute = replayed
    got = {(r["run_date"], r["table_name"]): (r["inserted"], r["closed"], r["overwritten"], r["held_back"])
           for r in wh.report(SNAPSHOT_DATES).collect()}
    want = {}
    for day, rep in brute.reports:
        for table, c in rep.items():
            want[(day, table)] = (c["inserted"], c["closed"], c["overwritten"], c["held_back"])
    assert got == want


def test_held_rows_match_oracle(replayed):
    wh, brute = replayed
    for d in SNAPSHOT_DATES:
        got = {(r["table_name"], r["id_value"], r["reason"]) for r in wh.held(d).collect()}
        assert got == set(brute.held[dt.date.fromisoformat(d)])


def test_keys_unique_and_one_open_row_per_id(replayed):
    wh, _ = replayed
    for spec in DIMENSIONS:
        rows = wh.dimension(SNAPSHOT_DATES[-1], spec.name).collect()
        keys = [r[spec.key] for r in rows]
        assert len(keys) == len(set(keys)) and min(keys) > 0
        open_ids = [r[spec.id] for r in rows if r["open_close_cd"] == "Y"]
        assert len(open_ids) == len(set(open_ids))


def test_rerun_changes_nothing(spark, replayed, tmp_path):
    wh, _ = replayed
    before = {spec.name: sorted(map(tuple, wh.dimension(SNAPSHOT_DATES[-1], spec.name).collect()))
              for spec in DIMENSIONS}
    facts = wh.fact().count()
    rerun = Warehouse(spark, wh.root)
    # A second run of the last date over the same state: same snapshot and as_of.
    rerun.load(Sources.read(spark, data_dir("sf0.001")), SNAPSHOT_DATES[-1], SNAPSHOT_DATES[-2], publish=False)
    after = {spec.name: sorted(map(tuple, rerun.dimension(SNAPSHOT_DATES[-1], spec.name).collect()))
             for spec in DIMENSIONS}
    assert after == before
    assert rerun.fact().count() == facts


def test_aggregate_of_every_run_equals_a_full_rebuild(replayed):
    from shelfwise.operators.aggregates import monthly_sales, star_join
    wh, _ = replayed
    cols = ["pdt_ky", "locn_ky", "ctgry_ky", "month_ky", "total_qty", "total_amt", "total_dscnt"]
    for d in SNAPSHOT_DATES:
        dims = wh.dimensions(d)
        full = monthly_sales(star_join(wh.fact(upto=d), dims["store"], dims["product"], dims["subcategory"],
                                       dims["category"]))
        got = sorted(tuple(r[c] for c in cols) for r in wh.aggregate(d).collect())
        want = sorted(tuple(r[c] for c in cols) for r in full.collect())
        assert got == want
        assert {r["row_insrt_tms"] for r in wh.aggregate(d).collect()} <= {dt.datetime.fromisoformat(d)}


def test_target_layer_matches_working_tables(replayed):
    wh, _ = replayed
    last = SNAPSHOT_DATES[-1]
    for spec in DIMENSIONS:
        got = sorted(map(tuple, wh.target(last, spec.name).select(*spec.columns).collect()))
        assert got == sorted(map(tuple, wh.dimension(last, spec.name).select(*spec.columns).collect()))
    assert sorted(map(tuple, wh.target_fact().collect())) == sorted(map(tuple, wh.fact().collect()))
