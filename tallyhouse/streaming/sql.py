"""DuckDB reference SQL for the streams' final tables, over views named after the raw datasets.

The tests compare each query with the constant of the same name.
"""

from tallyhouse.insights.sql import CAMPAIGN_RUNS_CTE
from tallyhouse.partner.sql import PARTNER_SALES_LOAD
from tallyhouse.recruiting.sql import WITH_RECORDS
from tallyhouse.seller.sql import WITH_FEEDS
from tallyhouse.warehouse.sql import WITH_MARTS, deduplicate_transactions_sql

STREAM_ORDERS_UPSERT = f"""{WITH_FEEDS}
SELECT project, product_id, order_date, run_date, orders_amount, orders_revenue, sales_amount,
       sales_revenue
FROM order_rows WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY project, product_id, order_date
    ORDER BY run_date DESC, orders_amount, orders_revenue, sales_amount, sales_revenue) = 1
"""

STREAM_PARTNER_UPSERT = PARTNER_SALES_LOAD

STREAM_MARKETPLACE_DAILY = f"""{WITH_MARTS}
SELECT date::DATE AS date, payment_method, count(*) AS transaction_count,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
       coalesce(sum(total_revenue), 0)::DECIMAL(22,2) AS revenue
FROM marketplace_facts WHERE date IS NOT NULL GROUP BY ALL
"""

STREAM_LATEST_STOCK = """
SELECT store_id, product_id, date, inventory_level, demand_forecast,
       (inventory_level::DECIMAL(19,4) - demand_forecast)::DECIMAL(19,4) AS inventory_gap,
       coalesce(inventory_gap < 0, false) AS is_short
FROM retail
WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  AND inventory_level IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id ORDER BY date DESC, inventory_level, demand_forecast) = 1
"""

STREAM_APPLICANT_STATUS = f"""{WITH_RECORDS}
SELECT vacancy_id, applicant_id, arg_max(status, changed_at) AS status,
       max(changed_at) AS changed_at, min(changed_at) AS first_changed_at, count(*) AS event_count
FROM hiring_events WHERE status IS NOT NULL GROUP BY 1, 2
"""

STREAM_CAMPAIGN_SALES = f"""
WITH {CAMPAIGN_RUNS_CTE},
counted AS ({deduplicate_transactions_sql("marketplace WHERE transaction_id IS NOT NULL")})
SELECT runs.*, count(transaction_id) AS transaction_count,
       coalesce(sum(total_revenue), 0)::DECIMAL(22,2) AS revenue
FROM runs LEFT JOIN counted
  ON counted.category = runs.category AND date::DATE BETWEEN start_date AND end_date
GROUP BY ALL
"""
