"""Calendar dimensions: year, half-year, quarter, month and day.

The range runs from 1 January of the first year to 31 December of the last
year of a timestamp column (the sales period).  Keys encode the period
(``yyyy``, ``yyyy*10+half``, ``yyyy*10+quarter``, ``yyyymm``, ``yyyymmdd``) and
``id`` is the 1-based position of the period in the range, computed
arithmetically so that no global ordering is needed.  Bounds are inclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.scalars import load_timestamp
from shelfwise.model import OPEN


def calendar_days(events: DataFrame, column: str = "transaction_time") -> DataFrame:
    """One row per day of the covered years, with its first year ``_y0``.

    The only input read is the min and max of ``column``; the days are
    generated from those two values.
    """
    bounds = events.agg(F.year(F.min(column)).alias("_y0"), F.year(F.max(column)).alias("_y1"))
    return bounds.filter(F.col("_y0").isNotNull()).select(
        "_y0",
        F.explode(F.sequence(F.make_date("_y0", F.lit(1), F.lit(1)),
                             F.make_date("_y1", F.lit(12), F.lit(31)),
                             F.expr("interval 1 day"))).alias("d"),
    )


def _half(d: Column) -> Column:
    return F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(2))


def _audit(as_of) -> list[Column]:
    t = load_timestamp(as_of)
    return [F.lit(OPEN).alias("open_close_cd"), t.alias("row_insrt_tms"), t.alias("row_updt_tms")]


def calendar_year(events: DataFrame, as_of, column: str = "transaction_time") -> DataFrame:
    days = calendar_days(events, column).filter((F.month("d") == 1) & (F.dayofmonth("d") == 1))
    y = F.year("d")
    return days.select(
        (y - F.col("_y0") + 1).cast("long").alias("id"),
        y.cast("long").alias("year_ky"),
        F.col("d").alias("year_start_date"),
        F.make_date(y, F.lit(12), F.lit(31)).alias("year_end_date"),
        *_audit(as_of))


def calendar_half_year(events: DataFrame, as_of, column: str = "transaction_time") -> DataFrame:
    days = calendar_days(events, column).filter(F.month("d").isin(1, 7) & (F.dayofmonth("d") == 1))
    y, h = F.year("d"), _half(F.col("d"))
    return days.select(
        ((y - F.col("_y0")) * 2 + h).cast("long").alias("id"),
        (y * 10 + h).cast("long").alias("half_year_ky"),
        y.cast("long").alias("year_ky"),
        F.col("d").alias("half_year_start_date"),
        F.last_day(F.add_months("d", 5)).alias("half_year_end_date"),
        *_audit(as_of))


def calendar_quarter(events: DataFrame, as_of, column: str = "transaction_time") -> DataFrame:
    days = calendar_days(events, column).filter(F.month("d").isin(1, 4, 7, 10) & (F.dayofmonth("d") == 1))
    y, q = F.year("d"), F.quarter("d")
    return days.select(
        ((y - F.col("_y0")) * 4 + q).cast("long").alias("id"),
        (y * 10 + q).cast("long").alias("quarter_ky"),
        y.cast("long").alias("year_ky"),
        (y * 10 + _half(F.col("d"))).cast("long").alias("half_year_ky"),
        F.col("d").alias("quarter_start_date"),
        F.last_day(F.add_months("d", 2)).alias("quarter_end_date"),
        *_audit(as_of))


def calendar_month(events: DataFrame, column: str = "transaction_time") -> DataFrame:
    days = calendar_days(events, column).filter(F.dayofmonth("d") == 1)
    y, m = F.year("d"), F.month("d")
    return days.select(
        ((y - F.col("_y0")) * 12 + m).cast("long").alias("id"),
        (y * 100 + m).cast("long").alias("month_ky"),
        (y * 10 + F.quarter("d")).cast("long").alias("quarter_ky"),
        y.cast("long").alias("year_ky"),
        (y * 10 + _half(F.col("d"))).cast("long").alias("half_year_ky"),
        F.col("d").alias("month_start_date"),
        F.last_day("d").alias("month_end_date"))


def calendar_day(events: DataFrame, column: str = "transaction_time") -> DataFrame:
    days = calendar_days(events, column)
    y, m = F.year("d"), F.month("d")
    start = F.col("d").cast("timestamp_ntz")
    return days.select(
        (F.datediff("d", F.make_date("_y0", F.lit(1), F.lit(1))) + 1).cast("long").alias("id"),
        (y * 10000 + m * 100 + F.dayofmonth("d")).cast("long").alias("day_ky"),
        (y * 100 + m).cast("long").alias("month_ky"),
        (y * 10 + F.quarter("d")).cast("long").alias("quarter_ky"),
        y.cast("long").alias("year_ky"),
        (y * 10 + _half(F.col("d"))).cast("long").alias("half_year_ky"),
        start.alias("day_start_time"),
        (start + F.expr("interval 1 day") - F.expr("interval 1 microsecond")).alias("day_end_time"))


def calendar_schemas() -> dict[str, T.StructType]:
    """Schemas of the five calendar tables, as the calendar builders return them."""
    audit = [T.StructField("open_close_cd", T.StringType()),
             T.StructField("row_insrt_tms", T.TimestampNTZType()),
             T.StructField("row_updt_tms", T.TimestampNTZType())]

    def longs(*names):
        return [T.StructField(n, T.LongType()) for n in names]

    def dates(*names):
        return [T.StructField(n, T.DateType()) for n in names]

    return {
        "year": T.StructType(longs("id", "year_ky") + dates("year_start_date", "year_end_date") + audit),
        "half_year": T.StructType(longs("id", "half_year_ky", "year_ky")
                                  + dates("half_year_start_date", "half_year_end_date") + audit),
        "quarter": T.StructType(longs("id", "quarter_ky", "year_ky", "half_year_ky")
                                + dates("quarter_start_date", "quarter_end_date") + audit),
        "month": T.StructType(longs("id", "month_ky", "quarter_ky", "year_ky", "half_year_ky")
                              + dates("month_start_date", "month_end_date")),
        "day": T.StructType(longs("id", "day_ky", "month_ky", "quarter_ky", "year_ky", "half_year_ky")
                            + [T.StructField("day_start_time", T.TimestampNTZType()),
                               T.StructField("day_end_time", T.TimestampNTZType())]),
    }
