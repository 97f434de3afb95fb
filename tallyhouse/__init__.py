"""Tallyhouse: a multi-channel retail data warehouse with feeds and analytics, built on PySpark."""
