"""Warehouse pipeline: stage CSV files, load a star schema and publish four data marts."""
