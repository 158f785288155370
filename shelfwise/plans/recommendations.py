"""Products that the customers of a product also bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir, write_and_read


def also_bought_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` others that most of its customers bought.

    ``share`` is the part of the product's customers who bought the other one, and
    ``lift`` compares it with the part among all customers.  A customer bought a product
    if a sale of it has a quantity above 0; buying it again changes nothing.  Ties go to
    the smaller id.

    Each customer's pairs are formed once, with the smaller id first, and counted where
    they arise, so that only sums of pairs are shuffled.  The planner splits a customer with
    very many products over several tasks, and cuts each product's ranking to ``k``
    before its shuffle.
    """
    bought = sales.filter("customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0").select("customer_id", "product_id").distinct()
    bought = write_and_read(bought, new_work_dir(sales.sparkSession, "bought"))
    other = bought.withColumnRenamed("product_id", "other_product_id")
    pairs = bought.join(other, "customer_id").filter("product_id < other_product_id") \
        .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("shared_customers"))
    either = F.array(F.struct(F.col("product_id").alias("p"), F.col("other_product_id").alias("o")),
                     F.struct(F.col("other_product_id").alias("p"), F.col("product_id").alias("o")))
    both = pairs.select(F.inline(either), "shared_customers").toDF("product_id", "other_product_id", "shared_customers")
    best = Window.partitionBy("product_id").orderBy(F.col("shared_customers").desc(), "other_product_id")
    ranked = both.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)

    customers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_buyers"))
    others = customers.toDF("other_product_id", "_other_buyers")
    everyone = bought.select(F.count_distinct("customer_id")).scalar()
    share = F.col("shared_customers") / F.col("_buyers")
    return ranked.join(customers, "product_id").join(others, "other_product_id").select(
        "product_id", "rank", "other_product_id", "shared_customers", share.alias("share"),
        (share / (F.col("_other_buyers") / everyone)).alias("lift"))
