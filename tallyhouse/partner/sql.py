"""DuckDB reference SQL for the partner queries, over views named after the raw datasets.

The tests compare each query with the constant of the same name.
"""

from tallyhouse.products.sql import SHARED_LISTINGS

PARTNER_BATCH_VALIDATION = """
SELECT batch_id, count(*) AS line_count,
       count(*) FILTER (date IS NULL) AS null_dates,
       count(*) FILTER (length(ga_sku) > 100) AS long_skus,
       count(*) FILTER (length(shop_name) > 80) AS long_shops,
       count(*) FILTER (length(consultant_name) > 200) AS long_consultants,
       count(*) FILTER (length(country) > 50) AS long_countries,
       null_dates + long_skus + long_shops + long_consultants + long_countries = 0 AS accepted
FROM partner_batch GROUP BY batch_id
"""

_WITH_LINES = f"""
WITH {SHARED_LISTINGS},
lines AS (
    SELECT batch_id, ga_sku, date, shop_name,
           round(revenue_in_purchase_price, 2)::DECIMAL(19,2) AS revenue_in_purchase_price,
           round(revenue_in_shop_price, 2)::DECIMAL(19,2) AS revenue_in_shop_price,
           amount, consultant_name, country
    FROM partner_batch
    WHERE batch_id IN (SELECT batch_id FROM ({PARTNER_BATCH_VALIDATION}) WHERE accepted))"""

PARTNER_SALES_LOAD = f"""{_WITH_LINES}
SELECT product_id, date, shop_name,
       sum(revenue_in_purchase_price)::DECIMAL(29,2) AS revenue_in_purchase_price,
       sum(revenue_in_shop_price)::DECIMAL(29,2) AS revenue_in_shop_price,
       sum(amount)::DECIMAL(28,4) AS amount, consultant_name, country
FROM lines JOIN partner_bridge USING (ga_sku)
GROUP BY batch_id, product_id, date, shop_name, consultant_name, country
QUALIFY batch_id = max(batch_id) OVER (
    PARTITION BY product_id, date, shop_name, consultant_name, country)
"""

PARTNER_SALES_REJECTS = f"""{_WITH_LINES}
SELECT 'upsert_ga_sales' AS job, * FROM lines ANTI JOIN partner_bridge USING (ga_sku)
"""
