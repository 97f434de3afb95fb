"""End-to-end warehouse refresh, from CSV files to published marts."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tallyhouse.warehouse.marts import publish_marts
from tallyhouse.warehouse.staging import load_staging
from tallyhouse.warehouse.star import load_warehouse

STAGES = ("staging", "warehouse", "marts")


def refresh(
    spark: SparkSession, input_dir: str, root: str, stages: Iterable[str] = STAGES
) -> dict[str, dict[str, int]]:
    """Run the selected ``stages`` in pipeline order and return rows written per stage and table.

    Each stage reads the previous stage's output under ``root`` and writes to ``<root>/<stage>``.
    All stages are idempotent, so rerunning the same call completes an interrupted refresh.
    """
    staging_dir, warehouse_dir, marts_dir = (f"{root}/{stage}" for stage in STAGES)
    steps = {
        "staging": lambda: load_staging(spark, input_dir, staging_dir),
        "warehouse": lambda: load_warehouse(spark, staging_dir, warehouse_dir),
        "marts": lambda: publish_marts(spark, warehouse_dir, marts_dir),
    }
    selected_stages = set(stages)
    if unknown := selected_stages - set(steps):
        raise ValueError(f"unknown stages: {', '.join(sorted(unknown))}")
    return {stage: step() for stage, step in steps.items() if stage in selected_stages}
