"""Loads move each sale as rarely as possible: shuffles and stored bytes of the largest tables."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from shelfwise.operators.aggregates import incremental_monthly_sales, monthly_sales, order_by_month, star_join
from shelfwise.plans.warehouse import Warehouse, warehouse_for
from shelfwise.session import write_and_read
from shelfwise.sources.snapshots import first_sent, read_table

from conftest import data_dir


def shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange rangepartitioning") + plan.count("Exchange hashpartitioning")


def test_the_monthly_aggregate_is_shuffled_once(spark):
    wh = warehouse_for(spark, data_dir("sf0.001"))
    previous, last = wh.runs()[-2:]
    dims = wh.dimensions(last)
    wide = star_join(wh.fact(), dims["store"], dims["product"], dims["subcategory"], dims["category"])
    whole = order_by_month(monthly_sales(wide, in_order=True))
    folded = order_by_month(incremental_monthly_sales(
        wh.aggregate(previous), wh.fact(upto=previous), wh.appended(last), wh.dimensions(previous), dims))
    assert shuffles(whole) == shuffles(folded) == 1
    expected = sorted(map(tuple, monthly_sales(wide).collect()))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, folded.collect())) == expected
    months = [r["month_ky"] for r in folded.collect()]
    assert months == sorted(months)


def test_sales_are_published_without_a_shuffle(spark, scratch):
    loaded = warehouse_for(spark, data_dir("sf0.001"))
    run = loaded.runs()[0]
    target = Warehouse(spark, scratch)
    spark.sparkContext.setJobGroup(scratch, "publish sales")
    target._write_sales(loaded.appended(run), "target_fact", run)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(stages) == 1
    assert sorted(map(tuple, target._sales("target_fact", [run]).collect()), key=str) == sorted(
        map(tuple, loaded.appended(run).collect()), key=str)


def test_written_tables_take_less_disk_than_with_the_default_codec(spark, scratch):
    rows = spark.range(20000).select(F.concat_ws(" ", *[F.hex(F.xxhash64("id", F.lit(i))) for i in range(8)]).alias("text"))
    write_and_read(rows, f"{scratch}/written")
    rows.write.parquet(f"{scratch}/default")
    size = {name: sum(len(open(f, "rb").read()) for f in glob.glob(f"{scratch}/{name}/*.parquet")) for name in ("written", "default")}
    assert size["written"] < 0.8 * size["default"]


def test_first_sent_sales_are_sorted_in_small_parts(spark):
    plan = first_sent(read_table(spark, data_dir("sf0.001"), "purchases"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    below = plan[plan.index("Exchange"):]  # what is done before the sales are dealt out
    assert "Sort" not in below and "Aggregate" not in below


def test_held_back_sales_are_not_compared_with_the_fact_again(spark):
    wh = warehouse_for(spark, data_dir("sf0.001"))
    previous, last = wh.runs()[-2:]
    held = {r["id_value"] for r in wh.held(previous).filter("table_name = 'sales'").collect()}
    arrived = {r["id"] for r in spark.read.parquet(wh.run_path(last, "sales_window")).collect()}
    staged = {r["id"] for r in spark.read.parquet(wh.run_path(last, "sales_staged")).collect()}
    assert held and arrived and not held & arrived
    assert held <= staged
