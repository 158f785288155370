"""Erasing customers: nothing of them is left in any stored file, and nothing else changes."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfwise.model import CUSTOMER
from shelfwise.plans.warehouse import Sources, Warehouse, erase_details

from conftest import data_dir


def stored_texts(root):
    """All texts in all files of all runs."""
    found = set()
    for file in Path(root).rglob("*.parquet"):
        if file.is_file():
            table = pq.ParquetFile(file).read()
            found.update(text for name in table.column_names if str(table.schema.field(name).type) == "string" for text in table[name].to_pylist() if text)
    return found


def test_no_file_keeps_an_erased_value(spark, scratch):
    src = Sources.read(spark, data_dir("sf0.001"))
    # Made-up addresses that name the customer, so that each can be found again.
    address = F.concat(F.lit("Owl Lane "), "id", F.lit(", "), F.col("snapshot_date").cast("string"))
    src = Sources(src.snapshots | {"customers": src.snapshots["customers"].withColumn("customer_address", address)}, src.purchases)
    wh = Warehouse(spark, f"{scratch}/wh").replay(src, src.dates()[:2])
    before = {run: wh.dimension(run, "customer").collect() for run in wh.runs()}
    gone = sorted({row.customer_id for row in before[wh.last_run]})[::3]
    names = tuple(f"Owl Lane {i}," for i in gone)
    assert any(text.startswith(names) for text in stored_texts(scratch))

    request = spark.createDataFrame([(i,) for i in [*gone, gone[0], -1, None]], "id long")
    assert len(erase_details(wh, CUSTOMER, request)) == 4
    left = stored_texts(scratch)
    assert not any(text.startswith(names) for text in left)
    assert any(text.startswith("Owl Lane") for text in left)
    for run, rows in before.items():
        expected = [[None if c in CUSTOMER.attribute_columns and row.customer_id in gone else row[c] for c in CUSTOMER.columns] for row in rows]
        for table in (wh.dimension(run, "customer"), wh.target(run, "customer")):
            assert sorted(map(str, expected)) == sorted(str(list(row)) for row in table.collect())
    assert erase_details(wh, CUSTOMER, request) == []
    assert wh._run_missing(src, src.dates()[:2], True) == []
