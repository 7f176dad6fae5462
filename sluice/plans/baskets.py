"""What customers buy, from the purchase export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.baskets import bought_products, bought_together
from sluice.session import scratch_dir
from sluice.sources.tables import read_table


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products with common buyers, and how much more often than by chance."""
    path = scratch_dir(spark, "bought-products")
    bought = bought_products(read_table(spark, root, "purchase_log"))
    bought.write.parquet(path)
    return bought_together(spark.read.schema(bought.schema).parquet(path))
