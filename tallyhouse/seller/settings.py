"""Delivery constants, run date filtering and per-deployment settings for the seller feed."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ReportWindow
from tallyhouse.products.identity import SELLER_CHANNEL

# A delivery is one project's report for one run date. It is loaded or skipped as a whole.
DELIVERY_KEY = ["project", "run_date"]
LOADED = "loaded"
SKIPPED = "skipped"


def filter_run_dates(df: DataFrame, run_dates: Sequence[datetime.date]) -> DataFrame:
    """Return the rows delivered on ``run_dates``, or all rows if ``run_dates`` is empty."""
    return df.filter(F.col("run_date").isin(list(run_dates))) if run_dates else df


@dataclass(frozen=True)
class SellerSettings:
    """Feed settings. ``barcode_projects`` identify products by barcode, others by seller SKU."""

    window: ReportWindow = ReportWindow()
    barcode_projects: Sequence[str] = ()
    channel_id: int = SELLER_CHANNEL
    channel_name: str = "WB"

    def uses_barcodes(self) -> Column:
        """Return a boolean column that is true where ``project`` is in ``barcode_projects``."""
        return F.col("project").isin(list(self.barcode_projects))
