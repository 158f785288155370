"""The small relational helpers, calendars, layers and CSV files on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.model import CUSTOMER
from shelfwise.operators import calendars
from shelfwise.operators.relational import (
    anti_join, append_rows, conform_columns, current_rows, distinct_keys, materialize, semi_join,
    stamp_audit, update_where,
)
from shelfwise.sources.csv_files import csv_export, csv_ingest, pair_folders
from shelfwise.sources.layers import create_layers, fill_calendars, layer_tables

T1 = dt.datetime(2024, 1, 1)


def test_conform_stamp_and_update(spark):
    src = spark.createDataFrame([(1, "a", "b", None, "x")], "id bigint, customer_first_name string, "
                                "customer_middle_name string, customer_last_name string, customer_address string")
    mapping = {"id": "customer_id", **{s: w for s, w in CUSTOMER.attributes}}
    schema = T.StructType([f for f in CUSTOMER.schema().fields if f.name in mapping.values()])
    rows = stamp_audit(conform_columns(src, mapping, schema).withColumn("customer_ky", F.lit(1).cast("long")), T1)
    assert current_rows(rows).count() == 1
    closed = update_where(rows, F.col("customer_id") == 1, {"open_close_cd": F.lit("N")})
    assert current_rows(closed).count() == 0 and closed.columns == rows.columns


def test_semi_anti_and_distinct(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "id bigint")
    b = spark.createDataFrame([(2,), (None,)], "k bigint")
    assert sorted(r[0] for r in semi_join(a, b, "id", "k").collect()) == [2]
    assert sorted((r[0] for r in anti_join(a, b, "id", "k").collect()), key=repr) == [1, None]
    assert distinct_keys(spark.createDataFrame([(1, 2), (1, 2), (1, 3)], "a int, b int"), ["a", "b"]).count() == 2


def test_append_rows_matches_columns_by_name(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "x")], "k bigint, v string").write.parquet(path)
    append_rows(spark.createDataFrame([("y", 2)], "v string, k bigint"), path, ["k", "v"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError):
        append_rows(spark.createDataFrame([("z",)], "v string"), path, ["k", "v"])


def test_materialize_as_view_and_table(spark, scratch):
    df = spark.range(3)
    assert materialize(df, "three_rows").count() == 3
    assert materialize(df, "t", "table", f"{scratch}/frozen").count() == 3


def test_calendar_two_years(spark):
    events = spark.createDataFrame([(dt.datetime(2020, 3, 1, 10),), (dt.datetime(2021, 11, 30, 23),)],
                                   "transaction_time timestamp_ntz")
    assert calendars.calendar_year(events, T1).count() == 2
    assert calendars.calendar_half_year(events, T1).count() == 4
    assert calendars.calendar_quarter(events, T1).count() == 8
    months = calendars.calendar_month(events).orderBy("id").collect()
    assert len(months) == 24 and months[1]["month_end_date"] == dt.date(2020, 2, 29)
    days = calendars.calendar_day(events).orderBy("id").collect()
    assert len(days) == 731 and days[0]["day_ky"] == 20200101 and days[-1]["id"] == 731
    assert days[0]["day_end_time"] == dt.datetime(2020, 1, 1, 23, 59, 59, 999999)
    for name, schema in calendars.calendar_schemas().items():
        assert schema.names


def test_create_layers_keeps_existing_tables(spark, scratch):
    first = create_layers(spark, scratch, "shop")
    assert set(first) == {"staging", "working", "target"}
    assert len(sum(first.values(), [])) == sum(len(t) for t in layer_tables().values())
    fill_calendars(spark, "shop", spark.createDataFrame([(dt.datetime(2020, 5, 1),), (None,)], "transaction_time timestamp_ntz"), T1)
    spark.sql("DROP TABLE shop_working.day")  # as in a session that doesn't know the table yet
    again = create_layers(spark, scratch, "shop")
    assert spark.table("shop_working.day").count() == spark.table("shop_target.day").count() == 366
    assert sum(again.values(), []) == []
    assert "monthly_sales" in layer_tables()["working"] and "monthly_sales" not in layer_tables()["target"]


def test_csv_round_trip_of_awkward_text(spark, scratch):
    # Made-up text with a comma, a quote, a line break, an empty string and a NULL.
    rows = [(1, 'a, "b"', "x\ny"), (2, "", None)]
    df = spark.createDataFrame(rows, "id bigint, t string, u string")
    path = f"{scratch}/csv"
    csv_export(df, path, line_sep="\r\n")
    back = csv_ingest(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_csv_header_must_match(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "id bigint, name string")
    path = f"{scratch}/csv"
    csv_export(df, path)
    wrong = T.StructType([T.StructField("id", T.LongType()), T.StructField("other", T.StringType())])
    with pytest.raises(Exception):
        csv_ingest(spark, path, wrong).collect()


def test_folders_pair_by_name(spark, scratch):
    for name in ("b", "a"):
        spark.range(1).write.parquet(f"{scratch}/{name}")
    assert pair_folders(spark, scratch, ["a", "b"]) == {"a": f"{scratch}/a", "b": f"{scratch}/b"}
    with pytest.raises(FileNotFoundError):
        pair_folders(spark, scratch, ["c"])


def test_money_survives_csv(spark, scratch):
    df = spark.createDataFrame([(1, Decimal("123456789.05"), Decimal("-0.50"))],
                               "id bigint, amount decimal(20,2), discount decimal(20,2)")
    path = f"{scratch}/m"
    csv_export(df, path)
    assert [tuple(r) for r in csv_ingest(spark, path, df.schema).collect()] == [(1, Decimal("123456789.05"),
                                                                                 Decimal("-0.50"))]


def test_cutoffs_do_not_depend_on_the_session_time_zone(spark):
    from shelfwise.sources.snapshots import extracted_before
    rows = [(1, dt.datetime(2023, 10, 1, 23, 59, 59)), (2, dt.datetime(2023, 10, 2, 0, 0, 0))]
    df = spark.createDataFrame(rows, "id bigint, extracted_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r["id"] for r in extracted_before(df, "2023-10-01").collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
