"""Snapshots that arrive after the warehouse was loaded, and runs that stop halfway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.model import DIMENSIONS
from shelfwise.plans.warehouse import Sources, Warehouse, warehouse_for

from conftest import data_dir

FIFTH = dt.date(2024, 2, 1)


def rows(df):
    return sorted(map(str, df.collect()))


def with_fifth_snapshot(src: Sources) -> Sources:
    """The sources plus one made-up snapshot with its sales."""
    snaps = {n: df.unionByName(df.filter("snapshot_date = date'2023-12-01'").withColumn("snapshot_date", F.lit(FIFTH)))
             for n, df in src.snapshots.items()}
    month = F.expr("interval 31 days")
    sales = src.purchases.filter("extracted_at >= timestamp_ntz'2023-12-02'").withColumn("id", F.col("id") + 10**12) \
        .withColumn("transaction_time", F.col("transaction_time") + month).withColumn("extracted_at", F.col("extracted_at") + month)
    return Sources(snaps, src.purchases.unionByName(sales))


def test_only_the_arrived_snapshot_runs_and_equals_a_full_replay(spark, scratch):
    base = data_dir("sf0.001")
    src = with_fifth_snapshot(Sources.read(spark, base))
    for name, df in {**src.snapshots, "purchases": src.purchases}.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    before = warehouse_for(spark, base)
    after = warehouse_for(spark, scratch)
    assert after.runs() == before.runs() + [FIFTH]
    assert {d: after.reused[d] for d in before.runs()} == before.reused
    full = Warehouse(spark, f"{scratch}/full").replay(src)
    for spec in DIMENSIONS:
        assert rows(after.dimension(FIFTH, spec.name)) == rows(full.dimension(FIFTH, spec.name))
    assert after.appended(FIFTH).count() > 0
    assert rows(after.fact()) == rows(full.fact()) == rows(after.target_fact())
    assert rows(after.aggregate(FIFTH)) == rows(full.aggregate(FIFTH))
    assert after.load_arrived(src).count() == 0


@pytest.mark.parametrize("layer", ["fact", "target_fact"])
def test_a_half_written_run_is_completed_without_duplicates(spark, scratch, layer, monkeypatch):
    src = Sources.read(spark, data_dir("sf0.001"))
    first, second = src.dates()[:2]
    wh = Warehouse(spark, scratch).replay(src, [first])
    write = Warehouse._write_sales

    def stop_halfway(self, sales, to, run_date):
        if to == layer:
            half = sales.filter("sls_id % 2 = 0")
            half.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(self._path(to, run_date))
            raise RuntimeError("stopped")
        write(self, sales, to, run_date)

    monkeypatch.setattr(Warehouse, "_write_sales", stop_halfway)
    with pytest.raises(RuntimeError):
        wh.load(src, second, first)
    monkeypatch.undo()
    wh.replay(src, [first, second])
    expected = warehouse_for(spark, data_dir("sf0.001")).fact(upto=second)
    assert rows(wh.fact()) == rows(wh.target_fact()) == rows(expected)


@pytest.mark.parametrize("shared", [False, True])
def test_a_late_snapshot_repeats_no_sale(spark, scratch, shared):
    src = Sources.read(spark, data_dir("sf0.001"))
    first, second, third = src.dates()[:3]
    wh = Warehouse(spark, f"{scratch}/late").replay(src, [first, third])
    early = rows(wh.fact())
    if shared:  # a further warehouse takes over the finished runs of the first one
        wh = Warehouse(spark, f"{scratch}/other", {d: f"{scratch}/late" for d in (first, third)})
    wh.replay(src, [first, second, third])
    full = warehouse_for(spark, data_dir("sf0.001"))
    for spec in DIMENSIONS:
        assert rows(wh.dimension(third, spec.name)) == rows(full.dimension(third, spec.name))
    assert rows(wh.fact()) == rows(full.fact(upto=third)) == rows(wh.target_fact())
    assert rows(wh.aggregate(third)) == rows(full.aggregate(third))
    assert wh.fact().groupBy("sls_id").count().filter("count > 1").count() == 0
    assert wh._run_missing(src, [first, second, third], True) == []
    if shared:
        assert rows(Warehouse(spark, f"{scratch}/late").fact()) == early
