"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_products(purchases: DataFrame) -> DataFrame:
    """``user_id, product_id`` once for each product that a user bought any of."""
    return purchases.where("quantity > 0").select("user_id", "product_id").dropna().distinct()


def bought_together(bought: DataFrame) -> DataFrame:
    """Pairs of products with a common buyer, their numbers of buyers, and ``lift``: how
    many times more buyers they share than if they were bought independently.

    ``bought`` has distinct rows and is read several times, so pass stored rows; the join
    can then split a user with very many products. Pairs are counted before they are
    shuffled.
    """
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    everyone = bought.agg(F.count_distinct("user_id").alias("all_buyers"))
    first, second = bought.toDF("user_id", "product_a"), bought.toDF("user_id", "product_b")
    pairs = first.join(second, "user_id").where("product_a < product_b").groupBy("product_a", "product_b")
    counted = pairs.agg(F.count("*").alias("buyers_both"))
    counted = counted.join(buyers.toDF("product_a", "buyers_a"), "product_a").join(buyers.toDF("product_b", "buyers_b"), "product_b")
    lift = F.col("buyers_both") * F.col("all_buyers") / (F.col("buyers_a") * F.col("buyers_b"))
    return counted.crossJoin(F.broadcast(everyone)).select(  # one row
        "product_a", "product_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift")
    )
