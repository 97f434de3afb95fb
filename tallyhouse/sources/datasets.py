"""The raw datasets and their declared schemas.

Column order matters: CSV columns are mapped by position, and deduplication breaks ties between
rows with the same key using the remaining columns in this order.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

SCHEMAS = {
    # One row per product, store and day.
    "retail": """
        date date, store_id string, product_id string, category string, region string,
        inventory_level decimal(18,4), units_sold decimal(18,4), units_ordered decimal(18,4),
        demand_forecast decimal(18,4), price decimal(10,2), discount decimal(5,2),
        weather_condition string, holiday_promotion string, competitor_pricing decimal(10,2),
        seasonality string""",
    # One row per online transaction.
    "marketplace": """
        transaction_id bigint, date timestamp_ntz, product_id string, category string,
        product_name string, units_sold int, price decimal(10,2), total_revenue decimal(12,2),
        region string, payment_method string""",
    # One row per campaign. Start and end dates are inclusive.
    "advertising": """
        campaign_id bigint, name string, category string, start_date date, end_date date,
        duration_days int, total_budget decimal(12,2)""",
    # One row per product that a project lists on a seller platform.
    "seller_catalog": """
        mp_id bigint, barcode string, mp_sku string, product_name string, project string""",
    # One row per product, order date and delivery (project and run date).
    "orders_report": """
        nm_id bigint, dt timestamp_ntz, orders_count bigint, orders_sum_rub decimal(18,2),
        buyouts_count bigint, buyouts_sum_rub decimal(18,2), project string, run_date date""",
    # One row per order line and delivery. sale_date is null until the line is sold.
    "sales_report": """
        order_date timestamp_ntz, product_id bigint, order_cost decimal(18,2),
        sale_date timestamp_ntz, products_count bigint, project string, run_date date""",
    # One row per raw API response from a seller platform.
    "api_pages": """
        page_id bigint, project string, run_date date, endpoint string,
        requested_skus array<string>, body string""",
    # One row per tenant-specific or shared product.
    "product_master": "id bigint, tenant string, cross_project_id bigint",
    # Maps a tenant's product to its SKU on a sales channel.
    "channel_skus": "product_id bigint, channel_id bigint, sku string, tenant string",
    # One row per receipt line from the partner's retail chain.
    "partner_batch": """
        batch_id bigint, date date, ga_sku string, consultant_name string, shop_name string,
        revenue_in_purchase_price decimal(18,4), revenue_in_shop_price decimal(18,4),
        amount decimal(18,4), country string""",
    # One row per stock count, before constraint validation.
    "stock_levels": """
        id bigint, last_updated_date date, product_id bigint, channel_id bigint, amount int,
        warehouse string""",
    # One row per raw JSON record from the recruiting service.
    "recruiting_records": "record_id bigint, entity string, run_date date, payload string",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the dataset's path, ``<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def dataset_glob(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an existing dataset's path as a glob, which streams need to read a single file."""
    if not files.exists(spark, dataset_path(data_dir, name)):
        raise FileNotFoundError(f"no dataset at {dataset_path(data_dir, name)}")
    return f"{data_dir}/{{{name}.parquet}}"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw datasets, in the order of ``names``."""
    return [read_dataset(spark, data_dir, name) for name in names]
