"""Predefined stock table queries. Each takes a SparkSession and a directory of raw datasets."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.constraints import check_constraints
from tallyhouse.plans.workspace import new_work_dir
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.stock.levels import StockLevels, read_stock_constraints


def stock_levels_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stock counts and return the accepted rows."""
    return _load_stock_levels(spark, data_dir).read()


def stock_levels_refused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected stock count with its violated constraint and number of occurrences."""
    return _load_stock_levels(spark, data_dir).read_refused()


def stock_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that violate each stock table constraint."""
    stock_df = read_dataset(spark, data_dir, "stock_levels")
    return check_constraints(stock_df, read_stock_constraints(spark, data_dir))


def _load_stock_levels(spark: SparkSession, data_dir: str) -> StockLevels:
    stock_table = StockLevels(spark, new_work_dir(spark, "stock"))
    stock_df = read_dataset(spark, data_dir, "stock_levels")
    stock_table.load(stock_df, read_stock_constraints(spark, data_dir))
    return stock_table
