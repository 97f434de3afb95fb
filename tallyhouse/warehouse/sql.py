"""DuckDB reference SQL for the warehouse queries, over views named after the raw datasets.

The tests compare each query with the constant of the same name.
"""


def _retail_facts_sql(source: str) -> str:
    return f"""
    SELECT * FROM {source}
    QUALIFY row_number() OVER (
        PARTITION BY date, store_id, product_id
        ORDER BY category, region, inventory_level, units_sold, units_ordered, demand_forecast,
                 price, discount, weather_condition, holiday_promotion, competitor_pricing,
                 seasonality) = 1"""


def deduplicate_transactions_sql(source: str) -> str:
    """Return SQL that deduplicates ``source`` by transaction, keeping the row that sorts first."""
    return f"""
    SELECT * FROM {source}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY date, product_id, category, product_name, units_sold, price, total_revenue,
                 region, payment_method) = 1"""


_LOADABLE_RETAIL = "retail WHERE category IS NOT NULL AND region = trim(region, ' ')"
_LOADABLE_MARKETPLACE = """marketplace
    WHERE region = trim(region, ' ') AND payment_method IS NOT NULL
      AND category IN (SELECT category FROM retail)"""

# The facts and marts as common table expressions, used as a prefix by other queries.
WITH_MARTS = f"""
WITH retail_facts AS ({_retail_facts_sql(_LOADABLE_RETAIL)}),
marketplace_facts AS ({deduplicate_transactions_sql(_LOADABLE_MARKETPLACE)}),
campaign_periods AS (
    SELECT DISTINCT campaign_id, start_date, end_date, duration_days, total_budget
    FROM advertising),
campaign_labels AS (
    SELECT campaign_id, name AS campaign_name, category AS category_name
    FROM advertising WHERE category IN (SELECT category FROM retail)
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY name, category) = 1),
sales AS (
    SELECT date, 'retail' AS channel, units_sold,
           (units_sold::DECIMAL(28,4) * price)::DECIMAL(29,6) AS revenue,
           product_id, category AS category_name, region AS region_name
    FROM retail_facts
    UNION ALL
    SELECT date::DATE, 'marketplace', units_sold, total_revenue, product_id, category, region
    FROM marketplace_facts),
retail_sales AS (SELECT * FROM sales WHERE channel = 'retail'),
inventory AS (
    SELECT date, store_id, product_id, category AS category_name, region AS region_name,
           inventory_level, demand_forecast, units_sold,
           (inventory_level::DECIMAL(19,4) - demand_forecast)::DECIMAL(19,4) AS inventory_gap
    FROM retail_facts),
campaigns AS (
    SELECT campaign_id, campaign_name, category_name, start_date, end_date, duration_days,
           total_budget, coalesce(sum(revenue), 0) AS revenue_during_campaign,
           CASE WHEN total_budget > 0
                THEN revenue_during_campaign::DOUBLE / total_budget::DOUBLE END AS roi
    FROM campaign_periods JOIN campaign_labels USING (campaign_id)
    LEFT JOIN (SELECT date, sum(revenue) AS revenue FROM retail_sales GROUP BY date)
           ON date BETWEEN start_date AND end_date
    GROUP BY 1, 2, 3, 4, 5, 6, 7)
"""

_LOAD_NO = "CASE WHEN date < '2024-10-01' THEN 1 ELSE 2 END"
_REGIONS = f"""
offered_regions AS (
    SELECT trim(region, ' ') AS region_name, min({_LOAD_NO}) AS load_no
    FROM (SELECT date, region FROM retail UNION ALL SELECT date, region FROM marketplace)
    WHERE region IS NOT NULL GROUP BY 1),
regions AS (
    SELECT * FROM offered_regions
    QUALIFY load_no = min(load_no) OVER (PARTITION BY lower(region_name)))"""

WAREHOUSE_LOAD = f"""{WITH_MARTS}, {_REGIONS}
SELECT 'fact_retail_sales' AS table_name, count(*) AS row_count FROM retail_facts
UNION ALL SELECT 'fact_marketplace_sales', count(*) FROM marketplace_facts
UNION ALL SELECT 'fact_advertising_campaigns', count(*) FROM campaign_periods
UNION ALL SELECT 'dim_categories', count(DISTINCT category) FROM retail
UNION ALL SELECT 'dim_regions', count(*) FROM offered_regions
UNION ALL SELECT 'dim_payment_methods', count(DISTINCT payment_method) FROM marketplace
UNION ALL SELECT 'dim_campaigns', count(*) FROM campaign_labels
UNION ALL SELECT 'dim_products', count(*) FROM (
    SELECT DISTINCT product_id FROM marketplace WHERE category IN (SELECT category FROM retail))
UNION ALL SELECT 'dim_stores', count(*) FROM (
    SELECT DISTINCT store_id FROM retail WHERE region = trim(region, ' '))
"""

_WITH_TWO_LOADS = f"""
WITH {_REGIONS},
loads AS (SELECT * FROM (VALUES (1), (2)) AS numbers (load_no)),
categories AS (SELECT category, min({_LOAD_NO}) AS since FROM retail GROUP BY 1),
offers AS (
    SELECT offer.*, loads.load_no
    FROM (SELECT 'retail' AS channel, * FROM retail
          UNION ALL BY NAME
          SELECT 'marketplace' AS channel, * FROM marketplace WHERE payment_method IS NOT NULL
         ) AS offer
    JOIN loads ON CASE loads.load_no WHEN 1 THEN date < '2024-10-01'
                                     ELSE date IS NULL OR date >= '2024-09-01' END
    JOIN categories ON categories.category = offer.category AND since <= loads.load_no
    JOIN regions ON region_name = offer.region AND regions.load_no <= loads.load_no),
added AS (
    (SELECT load_no, channel, region, date, units_sold::DECIMAL(28,4) * price AS revenue,
            inventory_level::DECIMAL(19,4) - demand_forecast AS gap
     FROM offers WHERE channel = 'retail'
     QUALIFY row_number() OVER (
         PARTITION BY date, store_id, product_id
         ORDER BY load_no, category, region, inventory_level, units_sold, units_ordered,
                  demand_forecast, price) = 1)
    UNION ALL
    (SELECT load_no, channel, region, date, total_revenue, NULL
     FROM offers WHERE channel = 'marketplace'
     QUALIFY row_number() OVER (
         PARTITION BY transaction_id
         ORDER BY load_no, date, product_id, category, product_name, units_sold, price,
                  total_revenue, region) = 1))"""

WAREHOUSE_INCREMENTAL_LOAD = f"""{_WITH_TWO_LOADS}
SELECT load_no, channel, region AS region_name, count(*) AS rows_added,
       coalesce(sum(revenue), 0) AS revenue
FROM added GROUP BY ALL
"""

MARTS_INCREMENTAL_REFRESH = f"""{_WITH_TWO_LOADS}
SELECT mart_name, date_trunc('month', date)::DATE AS month, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(38,6) AS total, max(load_no) AS load_no
FROM (SELECT 'sales_overview' AS mart_name, date, revenue AS amount, load_no FROM added
      UNION ALL SELECT 'sales_by_category_region', date, revenue, load_no
                FROM added WHERE channel = 'retail'
      UNION ALL SELECT 'inventory_vs_demand', date, gap, load_no
                FROM added WHERE channel = 'retail')
GROUP BY ALL
"""

DIM_CATEGORIES = f"""
SELECT (row_number() OVER (ORDER BY min({_LOAD_NO}), category))::INT AS category_id,
       category AS category_name, min({_LOAD_NO}) AS load_no
FROM retail WHERE category IS NOT NULL GROUP BY category
"""

DIM_REGIONS = f"""
WITH {_REGIONS}
SELECT (row_number() OVER (ORDER BY load_no, region_name))::INT AS region_id, * FROM regions
"""

DIM_PAYMENT_METHODS = f"""
SELECT (row_number() OVER (ORDER BY min({_LOAD_NO}), payment_method))::INT AS payment_method_id,
       payment_method AS payment_method_name, min({_LOAD_NO}) AS load_no
FROM marketplace WHERE payment_method IS NOT NULL GROUP BY payment_method
"""

DIM_PRODUCTS = f"""
SELECT product_id, product_name, category AS category_name, {_LOAD_NO} AS load_no
FROM marketplace WHERE category IN (SELECT category FROM retail)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_no, product_name, category) = 1
"""

DIM_STORES = """
SELECT store_id, min(region) AS region_name FROM retail WHERE region = trim(region, ' ') GROUP BY 1
"""

DIM_CAMPAIGNS = f"{WITH_MARTS} SELECT * FROM campaign_labels"

FACT_RETAIL_SALES = f"""{WITH_MARTS}
SELECT date, store_id, product_id, category AS category_name, region AS region_name,
       inventory_level, units_sold, units_ordered, demand_forecast, price, discount,
       competitor_pricing, weather_condition,
       coalesce(regexp_full_match(holiday_promotion, ' *[+]?0*1 *'), false) AS holiday_promotion,
       seasonality
FROM retail_facts
"""

FACT_MARKETPLACE_SALES = f"""{WITH_MARTS}
SELECT transaction_id, date, product_id, category AS category_name, region AS region_name,
       payment_method AS payment_method_name, units_sold, price, total_revenue
FROM marketplace_facts
"""

FACT_ADVERTISING_CAMPAIGNS = f"{WITH_MARTS} SELECT * FROM campaign_periods"

MART_SALES_OVERVIEW = (
    f"{WITH_MARTS} SELECT date, channel, units_sold, revenue FROM sales"
)

MART_SALES_BY_CATEGORY_REGION = f"""{WITH_MARTS}
SELECT date, category_name, region_name, units_sold, revenue FROM retail_sales
"""

MART_INVENTORY_VS_DEMAND = f"{WITH_MARTS} SELECT * FROM inventory"

MART_CAMPAIGN_EFFECTIVENESS = f"""{WITH_MARTS}
SELECT *, rank() OVER (ORDER BY roi DESC NULLS FIRST) AS roi_rank FROM campaigns
"""

_CONTROL_COLUMNS = {
    "sales_overview": ("sales", "date", "revenue"),
    "sales_by_category_region": ("retail_sales", "date", "revenue"),
    "inventory_vs_demand": ("inventory", "date", "inventory_gap"),
    "campaign_effectiveness": ("campaigns", "start_date", "total_budget"),
}
MARTS_PUBLISH = WITH_MARTS + " UNION ALL ".join(
    f"""
    SELECT '{mart}' AS mart_name, count(*) AS row_count, min({date_col}) AS first_date,
           max({date_col}) AS last_date, coalesce(sum({measure_col}), 0)::DECIMAL(38,6) AS total
    FROM {cte_name}"""
    for mart, (cte_name, date_col, measure_col) in _CONTROL_COLUMNS.items()
)

SALES_INVENTORY_SNAPSHOT_EXPORT = f"""{WITH_MARTS}
SELECT snapshot_date, date, store_id, product_id, inventory_level, units_sold,
       (units_sold::DECIMAL(28,4) * price)::DECIMAL(29,6) AS revenue
FROM retail_facts
JOIN (VALUES (DATE '2025-03-18'), (DATE '2025-03-19')) AS runs (snapshot_date)
  ON snapshot_date - date BETWEEN 1 AND 90
"""

DATABASE_LOAD_AND_EXTRACT = "SELECT * FROM marketplace"

WAREHOUSE_LOSS_AUDIT = """
WITH checked AS (
    SELECT *, CASE WHEN category IS NULL THEN 'null_category'
                   WHEN category NOT IN (SELECT category FROM retail WHERE category IS NOT NULL)
                        THEN 'unknown_category'
                   WHEN region IS NULL THEN 'null_region'
                   WHEN region <> trim(region, ' ') THEN 'padded_region'
                   WHEN source = 'marketplace' AND payment_method IS NULL
                        THEN 'null_payment_method' END AS loss
    FROM (SELECT 'retail' AS source, * FROM retail
          UNION ALL BY NAME SELECT 'marketplace' AS source, * FROM marketplace)),
placed AS (
    SELECT source, loss, units_sold::DECIMAL(28,4) * price AS revenue,
           row_number() OVER (
               PARTITION BY loss, date, store_id, product_id
               ORDER BY category, region, inventory_level, units_sold, units_ordered,
                        demand_forecast, price) AS place
    FROM checked WHERE source = 'retail'
    UNION ALL
    SELECT source, loss, total_revenue,
           row_number() OVER (
               PARTITION BY loss, transaction_id
               ORDER BY date, product_id, category, product_name, units_sold, price, total_revenue)
    FROM checked WHERE source = 'marketplace')
SELECT source, coalesce(loss, if(place = 1, 'loaded', 'repeated_key')) AS outcome,
       count(*) AS row_count, coalesce(sum(revenue), 0) AS revenue
FROM placed GROUP BY ALL
"""

DIMENSION_DRIFT = """
WITH sightings AS (
    SELECT 'dim_stores' AS dimension, 'region_name' AS attribute, store_id AS member,
           region AS value, date, true AS qualifies
    FROM retail WHERE region = trim(region, ' ')
    UNION ALL
    SELECT 'dim_products', 'product_name', product_id, product_name, date::DATE,
           category IN (SELECT category FROM retail)
    FROM marketplace),
latest AS (
    SELECT DISTINCT ON (dimension, member)
           dimension, attribute, member, value AS latest_value, date AS last_seen
    FROM sightings WHERE value IS NOT NULL AND date IS NOT NULL ORDER BY date DESC, value)
SELECT * FROM latest
JOIN (SELECT dimension, member, min(value) AS stored_value FROM sightings WHERE qualifies
      GROUP BY ALL) USING (dimension, member)
WHERE stored_value IS DISTINCT FROM latest_value
"""
