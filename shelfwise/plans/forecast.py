"""Weekly demand of the product categories, forecast from the sales known at a given day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.scalars import load_timestamp
from shelfwise.session import new_work_dir, write_and_read
from shelfwise.sources.snapshots import as_timestamp

YEAR = 52  # weeks, so that a week is compared with one of the same weekdays
TREND = 26  # weeks before the forecast whose growth over last year is carried on


def forecast_category_demand(sales: DataFrame, products: DataFrame, subcategories: DataFrame, categories: DataFrame,
                             start: dt.date, weeks: int = 13) -> DataFrame:
    """Forecast, actual and last year's quantity of each category in the ``weeks`` from the Monday ``start``.

    ``sales`` holds first-sent sales with ``first_extracted_at``.  Only those extracted
    before ``start`` enter the forecast and last year's quantity.

    The season is that of all categories together, as the weeks of a single one vary too much:
    last year's total of the week, averaged with its neighbours, times this year's growth.  Growth
    compares the last weeks with those a year earlier as they were known then, as late sales are
    still to come, and counts only as far as it exceeds twice its standard error.  Each category
    gets its share in the sales of the past year.  Without sales a year ago, the mean week of the
    past year takes the place of the season.

    Sales are summed by product and week before they meet the category, and everything after that
    works on one row for each category and week.
    """
    def known_on(day: dt.date) -> Column:
        known = F.col("first_extracted_at") < load_timestamp(as_timestamp(day))
        return F.sum(F.when(known, quantity).otherwise(0))

    quantity = F.coalesce("quantity", F.lit(0))
    week = F.floor(F.date_diff(F.col("transaction_time").cast("date"), F.lit(start)) / 7).cast("int")
    sold = sales.groupBy("product_id", week.alias("week")).agg(
        F.sum(quantity).alias("qty"), known_on(start).alias("known_qty"), known_on(start - dt.timedelta(weeks=YEAR)).alias("then_qty"))
    category_of = products.select(F.col("id").alias("product_id"), "subcategory_id") \
        .join(subcategories.select(F.col("id").alias("subcategory_id"), "category_id"), "subcategory_id") \
        .join(categories.select(F.col("id").alias("category_id")), "category_id").select("product_id", "category_id")
    sums = sold.join(category_of, "product_id").groupBy("category_id", "week").agg(*[F.sum(c).alias(c) for c in ("qty", "known_qty", "then_qty")])
    sums = write_and_read(sums, new_work_dir(sales.sparkSession, "weekly-demand"))

    past_year = F.sum(F.when(F.col("week").between(-YEAR, -1), F.col("known_qty")).otherwise(0))
    levels, total_level = sums.groupBy("category_id").agg(past_year.alias("_own")), sums.agg(past_year.alias("_year"))
    sides = F.inline(F.array(F.struct(F.col("week"), F.col("known_qty").alias("now"), F.lit(0).cast("long").alias("then")),
                             F.struct((F.col("week") + YEAR).alias("week"), F.lit(0).cast("long").alias("now"), F.col("then_qty").alias("then"))))
    trend = sums.select(sides).filter(F.col("week").between(-TREND, -1)).groupBy("week").agg((F.sum("now") - F.sum("then")).alias("more"), F.sum("then").alias("then")) \
        .agg(F.sum("more").alias("more"), (F.stddev("more") * F.sqrt(F.count("more"))).alias("error"), F.sum("then").alias("then"))
    certain = F.signum("more") * F.greatest(F.abs("more") - 2 * F.coalesce("error", F.abs("more")), F.lit(0.0))
    growth = trend.select(F.when(F.col("then") > 0, 1 + certain / F.col("then")).otherwise(1.0))
    # Each week of last year counts for the week a year later and, by half as much, for those next to it.
    near = F.explode(F.array(*[F.struct((F.col("week") + YEAR + d).alias("week"), F.lit(w).alias("w")) for d, w in ((-1, 0.25), (0, 0.5), (1, 0.25))]))
    season = sums.select("known_qty", near.alias("_at")).groupBy(F.col("_at.week").alias("week")).agg(F.sum(F.col("known_qty") * F.col("_at.w")).alias("_season"))

    grid = categories.select(F.col("id").alias("category_id")).distinct().select("category_id", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"))
    last_year = sums.select("category_id", (F.col("week") + YEAR).alias("week"), F.col("known_qty").alias("last_year_qty"))
    rows = grid.join(sums.select("category_id", "week", "qty"), ["category_id", "week"], "left") \
        .join(last_year, ["category_id", "week"], "left").join(levels, "category_id", "left").join(season, "week", "left") \
        .withColumns({"_year": total_level.scalar(), "_growth": growth.scalar()})
    total = F.when(F.col("_season") > 0, F.col("_season") * F.col("_growth")).otherwise(F.col("_year") / YEAR)
    share = F.when(F.col("_year") > 0, F.col("_own") / F.col("_year"))
    return rows.select("category_id", F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
                       F.greatest(F.coalesce(total * share, F.lit(0.0)), F.lit(0.0)).cast("double").alias("forecast_qty"),
                       F.coalesce("qty", F.lit(0)).cast("long").alias("actual_qty"),
                       F.coalesce("last_year_qty", F.lit(0)).cast("long").alias("last_year_qty"))
