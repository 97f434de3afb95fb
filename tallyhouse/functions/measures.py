"""Shared business measure definitions that must be consistent across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def retail_revenue() -> Column:
    """Return units sold times the list price, before any discount."""
    return F.col("units_sold") * F.col("price")


def net_price() -> Column:
    """Return the list price after the percentage discount, treating a null discount as 0."""
    return F.col("price") * (1 - F.coalesce("discount", F.lit(0)) / 100)


def inventory_gap() -> Column:
    """Return inventory minus forecast demand. A negative value indicates a shortage."""
    return F.col("inventory_level") - F.col("demand_forecast")


def realized_cost() -> Column:
    """Return an order line's cost if it has a sale date, otherwise 0."""
    return F.when(F.col("sale_date").isNotNull(), F.col("order_cost")).otherwise(0)
