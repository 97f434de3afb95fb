"""Estimate the price elasticity of demand from units sold and net price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import net_price
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.operators.filters import drop_null_keys

MIN_OBSERVATIONS = 30


def price_elasticity(retail: DataFrame) -> DataFrame:
    """Estimate elasticity per category as the least-squares slope of log units on log net price.

    Both are demeaned by store and product, so the slope reflects price changes rather than
    differences between products. It is null if there are too few observations or no price ever
    changed. Computing it from per-series moments avoids a second pass for the means.
    """
    sales_df = drop_null_keys(retail, ["store_id", "product_id"]).withColumn(
        "net_price", net_price()
    )
    x = F.log("net_price")
    y = F.log("units_sold")
    n = F.count("*")
    moments_df = (
        sales_df.filter((F.col("units_sold") > 0) & (F.col("net_price") > 0))
        .groupBy(F.col("category_name").alias("category"), "store_id", "product_id")
        .agg(
            n.alias("n"),
            (F.covar_pop(x, y) * n).alias("xy"),
            (F.var_pop(x) * n).alias("xx"),
            (F.min("net_price") < F.max("net_price")).alias("varies"),
        )
    )
    is_defined = (F.sum("n") >= MIN_OBSERVATIONS) & F.bool_or("varies")
    return moments_df.groupBy("category").agg(
        F.sum("n").alias("observations"),
        F.when(is_defined, safe_ratio(F.sum("xy"), F.sum("xx"))).alias("elasticity"),
    )
