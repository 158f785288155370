"""Inputs and settings that must stop a job, and what they leave behind."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import types as T

from shelfwise.operators import quality
from shelfwise.session import state_root
from shelfwise.sources.csv_files import stage_reload

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(12, 2))])


def _folder(scratch: str, line: str) -> str:
    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as out:
        out.write(f"ID,AMOUNT\n{line}\n")
    return folder


@pytest.mark.parametrize("line", ["7.0000001,1.23", "7,1.239"])
def test_digits_that_a_column_cannot_hold_stop_the_staging(spark, scratch, line):
    staging = os.path.join(scratch, "staging")
    with pytest.raises(Exception, match="fractional value|too many decimals"):
        stage_reload(spark, {"sales": _folder(scratch, line)}, {"sales": SCHEMA}, staging)
    assert not os.path.exists(staging) or os.listdir(staging) == []


def test_staging_leaves_only_the_staged_tables(spark, scratch):
    staging = os.path.join(scratch, "staging")
    out = stage_reload(spark, {"sales": _folder(scratch, "7.0,1.230")}, {"sales": SCHEMA}, staging)
    assert [tuple(map(str, r)) for r in spark.read.parquet(out["sales"]).collect()] == [("7", "1.23")]
    assert os.listdir(staging) == ["sales"]


def test_audit_names_every_failing_table(spark):
    many = spark.range(300).selectExpr("id % 150 as id", "'x' as country_desc")
    few = spark.createDataFrame([(1, "a"), (1, "b")], "id long, category_desc string")
    with pytest.raises(quality.AuditFailed, match="categories, countries"):
        quality.gate({"countries": many, "categories": few}, ["countries", "categories"])


def test_a_cluster_needs_a_shared_state_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://head:7077")
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        state_root(session)
