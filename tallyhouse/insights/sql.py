"""DuckDB reference SQL for the exact (non-sketch) queries, over views named after the raw datasets.

The tests compare each query with the constant of the same name.
"""

from tallyhouse.partner.sql import PARTNER_SALES_LOAD
from tallyhouse.products.sql import SHARED_LISTINGS
from tallyhouse.seller.sql import SALES_FEED_LOAD
from tallyhouse.warehouse.sql import WITH_MARTS

# Reusable CTE shared by other queries.
CAMPAIGN_RUNS_CTE = """
runs AS (
    SELECT DISTINCT campaign_id, category, start_date, end_date FROM advertising
    WHERE campaign_id IS NOT NULL AND category IS NOT NULL AND start_date <= end_date)"""

_CATEGORY_DAYS_CTE = """
category_days AS (
    SELECT category_name, date, coalesce(sum(revenue), 0) AS revenue
    FROM retail_sales GROUP BY ALL)"""
_VALID_INVENTORY_CTE = """
listed AS (
    SELECT * FROM inventory
    WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL)"""

CAMPAIGN_CATEGORY_UPLIFT = f"""{WITH_MARTS}, {CAMPAIGN_RUNS_CTE}, {_CATEGORY_DAYS_CTE}
SELECT campaign_id, category, start_date, end_date,
       coalesce(sum(revenue) FILTER (date >= start_date), 0) AS revenue_during,
       coalesce(sum(revenue) FILTER (date < start_date), 0) AS revenue_before,
       CASE WHEN revenue_before > 0 THEN revenue_during / revenue_before END AS uplift_ratio
FROM runs LEFT JOIN category_days
  ON category_name = category AND date <= end_date
 AND start_date - date <= end_date - start_date + 1
GROUP BY 1, 2, 3, 4
"""

CAMPAIGN_SHARED_ATTRIBUTION = f"""{WITH_MARTS}, {CAMPAIGN_RUNS_CTE}, {_CATEGORY_DAYS_CTE}
SELECT campaign_id, category, start_date, end_date, count(date) AS sales_days,
       coalesce(sum(share), 0) AS attributed_revenue
FROM (SELECT *, revenue / count(*) OVER (PARTITION BY category, date) AS share
      FROM runs LEFT JOIN category_days
        ON category_name = category AND date BETWEEN start_date AND end_date)
GROUP BY ALL
"""

MONTHLY_CATEGORY_TREND = f"""{WITH_MARTS},
months AS (
    SELECT channel, category_name AS category, date_trunc('month', date)::DATE AS month,
           coalesce(sum(revenue), 0) AS revenue
    FROM sales WHERE date IS NOT NULL GROUP BY ALL)
SELECT this.*, previous.revenue AS previous_revenue,
       CASE WHEN previous.revenue > 0 THEN this.revenue / previous.revenue END AS growth_ratio,
       sum(this.revenue) OVER (
           PARTITION BY this.channel, this.category, year(this.month) ORDER BY this.month
       ) AS year_to_date
FROM months AS this LEFT JOIN months AS previous
  ON previous.channel = this.channel AND previous.category = this.category
 AND previous.month + INTERVAL 1 MONTH = this.month
"""

PRODUCT_ABC_CLASSES = f"""{WITH_MARTS},
products AS (
    SELECT product_id, sum(revenue) AS revenue FROM sales
    WHERE product_id IS NOT NULL GROUP BY 1 HAVING sum(revenue) > 0),
ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS so_far,
           sum(revenue) OVER () AS overall
    FROM products WINDOW best AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, revenue_rank, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

CROSS_CHANNEL_PRODUCT_SALES = f"""
WITH {SHARED_LISTINGS},
seller AS (
    SELECT product_id, date_trunc('month', sale_date)::DATE AS month, sum(sales_amount) AS units,
           sum(sales_revenue) AS revenue
    FROM ({SALES_FEED_LOAD})
    JOIN shared_listings ON channel_id = 1 AND tenant = project_name AND sku = product_sku
    GROUP BY ALL),
partner AS (
    SELECT product_id, date_trunc('month', date)::DATE AS month, sum(amount) AS units,
           sum(revenue_in_shop_price) AS revenue
    FROM ({PARTNER_SALES_LOAD}) GROUP BY ALL)
SELECT product_id, month, coalesce(seller.units, 0)::BIGINT AS seller_units,
       coalesce(seller.revenue, 0) AS seller_revenue, coalesce(partner.units, 0) AS partner_units,
       coalesce(partner.revenue, 0) AS partner_revenue
FROM seller FULL JOIN partner USING (product_id, month)
"""

STORE_PRODUCT_COVERAGE = f"""{WITH_MARTS}, {_VALID_INVENTORY_CTE}
SELECT store_id, product_id, date AS stock_date, inventory_level, demand AS avg_daily_demand,
       CASE WHEN demand > 0 THEN inventory_level / demand END AS coverage_days
FROM (SELECT *, avg(demand_forecast) OVER (
                    PARTITION BY store_id, product_id ORDER BY date
                    RANGE INTERVAL 30 DAY PRECEDING) AS demand
      FROM listed)
WHERE inventory_level IS NOT NULL
QUALIFY date = max(date) OVER (PARTITION BY store_id, product_id)
"""

STOCKOUT_RUNS = f"""{WITH_MARTS}, {_VALID_INVENTORY_CTE},
empty_days AS (
    SELECT *, lag(date) OVER (PARTITION BY store_id, product_id ORDER BY date) AS day_before
    FROM listed WHERE inventory_level <= 0)
SELECT store_id, product_id, first_date, max(date) AS last_date, count(*)::INT AS run_days,
       coalesce(sum(demand_forecast), 0)::DECIMAL(28,4) AS missed_demand
FROM (SELECT *, max(date) FILTER (day_before IS DISTINCT FROM date - 1)
                OVER (PARTITION BY store_id, product_id ORDER BY date) AS first_date
      FROM empty_days)
GROUP BY ALL
"""

FORECAST_ACCURACY = f"""{WITH_MARTS}
SELECT *, CASE WHEN units_sold > 0 THEN absolute_error / units_sold END AS error_ratio
FROM (SELECT date_trunc('month', date)::DATE AS month, category, region, count(*) AS fact_count,
             sum(units_sold)::DECIMAL(28,4) AS units_sold,
             sum(demand_forecast - units_sold)::DECIMAL(29,4) AS total_error,
             sum(abs(demand_forecast - units_sold))::DECIMAL(29,4) AS absolute_error
      FROM retail_facts
      WHERE date IS NOT NULL AND demand_forecast IS NOT NULL AND units_sold IS NOT NULL
      GROUP BY ALL)
"""

REVENUE_PRICE_VOLUME_SPLIT = f"""{WITH_MARTS},
chosen AS (
    SELECT least(greatest(DATE '2025-01-01', min(date)), max(date)) AS period_start,
           least(greatest(DATE '2025-12-31', min(date)), max(date)) AS period_end
    FROM sales),
products AS (
    SELECT channel, category_name, period_start, period_end, product_id,
           sum(revenue) FILTER (date >= period_start) AS now,
           sum(revenue) FILTER (date < period_start) AS earlier,
           sum(units_sold) FILTER (date >= period_start) AS units,
           sum(units_sold) FILTER (date < period_start) AS earlier_units
    FROM sales, chosen
    WHERE date <= period_end AND period_start - date <= period_end - period_start + 1
      AND units_sold IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL),
valued AS (
    SELECT *, CASE WHEN product_id IS NOT NULL AND now > 0 AND earlier > 0 AND units > 0
                        AND earlier_units > 0
                   THEN units::DOUBLE * earlier::DOUBLE / earlier_units::DOUBLE END AS at_old_prices
    FROM products)
SELECT channel, category_name, period_start, period_end, coalesce(sum(now), 0) AS revenue,
       coalesce(sum(earlier), 0) AS previous_revenue,
       coalesce(sum(now) FILTER (at_old_prices > 0), 0) AS common_revenue,
       coalesce(sum(earlier) FILTER (at_old_prices > 0), 0) AS common_previous_revenue,
       sum(at_old_prices) / common_previous_revenue::DOUBLE AS volume_index,
       common_revenue::DOUBLE / sum(at_old_prices) AS price_index
FROM valued GROUP BY 1, 2, 3, 4
"""

DAILY_REVENUE_ANOMALIES = f"""{WITH_MARTS},
days AS (
    SELECT channel, member, date, coalesce(sum(revenue), 0) AS revenue
    FROM (SELECT 'retail' AS channel, store_id AS member, date,
                 units_sold::DECIMAL(28,4) * price AS revenue FROM retail_facts
          UNION ALL SELECT 'marketplace', region, date::DATE, total_revenue FROM marketplace_facts)
    WHERE member IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT today.*, earlier.revenue::DECIMAL(30,8) AS past,
           median(past) OVER (PARTITION BY today.channel, today.member, today.date) AS usual
    FROM days AS today LEFT JOIN days AS earlier
      ON earlier.channel = today.channel AND earlier.member = today.member
     AND today.date - earlier.date BETWEEN 1 AND 28),
judged AS (
    SELECT channel, member, date, revenue, usual, count(past)::INT AS history_days,
           median(abs(past - usual)) AS deviation
    FROM pairs GROUP BY ALL)
SELECT channel, member, date, revenue, history_days,
       if(history_days >= 14, usual::DOUBLE, NULL) AS usual_revenue,
       if(history_days >= 14, deviation::DOUBLE, NULL) AS usual_deviation,
       if(history_days >= 14, abs(revenue::DECIMAL(30,8) - usual) > 5 * deviation, NULL)
           AS is_anomaly
FROM judged
"""
