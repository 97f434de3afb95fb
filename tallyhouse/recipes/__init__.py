"""Example queries that apply each operator to a common use case on the raw datasets.

Each recipe is named after the operator it demonstrates and takes a SparkSession and a directory of
raw datasets. The constant after it is the equivalent DuckDB SQL, used as the reference in tests.
"""
