"""Forecasting and estimation models fitted on the fact tables with Spark aggregations and MLlib."""
