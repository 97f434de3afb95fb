"""The reports stated in DuckDB SQL, over views named like the raw datasets.

The tests compare each query with the constant of the same name.
"""

from tallyhouse.warehouse.sql import WITH_MARTS


def _period_presets_sql(table: str, column: str) -> str:
    return f"""(
    SELECT unnest(['full', 'current_month', 'last_7', 'last_30', 'last_90']) AS period,
           unnest([first_day, date_trunc('month', last_day)::DATE,
                   greatest(first_day, last_day - 7), greatest(first_day, last_day - 30),
                   greatest(first_day, last_day - 90)]) AS period_start,
           last_day AS period_end
    FROM (SELECT min({column}) AS first_day, max({column}) AS last_day FROM {table})
    WHERE first_day IS NOT NULL)"""


_SALES_SUMS = """coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(units_sold), 0)::DECIMAL(28,4) AS units_sold"""
_STOCK_SUMS = """coalesce(sum(inventory_level), 0)::DECIMAL(28,4) AS inventory_level,
       coalesce(sum(demand_forecast), 0)::DECIMAL(28,4) AS demand_forecast,
       coalesce(sum(units_sold), 0)::DECIMAL(28,4) AS units_sold"""
_DAILY_STOCK = f"""
daily_stock AS (SELECT date, {_STOCK_SUMS} FROM inventory WHERE date IS NOT NULL GROUP BY date)"""
_PERIOD_SALES = f"""
period_sales AS (
    SELECT period, period_start, period_end, coalesce(sum(revenue), 0) AS total_revenue,
           coalesce(sum(units_sold), 0)::DECIMAL(28,4) AS total_units
    FROM {_period_presets_sql("sales", "date")} JOIN sales ON date BETWEEN period_start AND period_end
    GROUP BY ALL)"""

DASHBOARD_REFRESH = f"""{WITH_MARTS}, {_PERIOD_SALES}, {_DAILY_STOCK}
SELECT period_start, period_end, total_revenue, total_units, date AS snapshot_date,
       inventory_level AS total_inventory_units,
       CASE WHEN total_units > 0 AND inventory_level > 0
            THEN total_units / inventory_level END AS itr
FROM period_sales ASOF LEFT JOIN daily_stock ON period_end >= date
WHERE period = 'last_30'
"""

REPORT_GROUPED_EXPORT = f"""{WITH_MARTS}
SELECT date, category_name, avg(inventory_gap) AS inventory_gap
FROM inventory
WHERE date >= (SELECT max(date) - 90 FROM inventory)
  AND region_name IN ('North', 'South', 'Central')
GROUP BY ALL
"""

REPORT_ROWS_EXPORT = f"""{WITH_MARTS}
SELECT * FROM campaigns
WHERE start_date BETWEEN '2024-04-01' AND '2024-12-31'
  AND category_name IN ('Kitchenware', 'Skin Care', 'Décor')
"""

REPORT_TOTALS = WITH_MARTS + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS value_column, coalesce(sum({name}), 0)::DECIMAL(29,4) AS sum_value,
           avg({name}) AS avg_value, count({name}) AS count_value,
           min({name})::DECIMAL(19,4) AS min_value, max({name})::DECIMAL(19,4) AS max_value
    FROM inventory WHERE date IS NOT NULL HAVING count(*) > 0"""
    for name in ("inventory_level", "demand_forecast", "units_sold", "inventory_gap")
)

REPORT_FILTER_OPTIONS = WITH_MARTS + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS value,
           row_number() OVER (ORDER BY {name}) AS sort_position
    FROM inventory WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("store_id", "product_id", "category_name", "region_name")
)

REPORT_PERIOD_PRESETS = WITH_MARTS + " UNION ALL ".join(
    f"""
    SELECT '{mart}' AS mart_name, '{column}' AS date_column, period, period_start, period_end,
           count(*) AS row_count
    FROM {_period_presets_sql(rows, column)} JOIN {rows} ON {column} BETWEEN period_start AND period_end
    GROUP BY ALL"""
    for mart, rows, column in [
        ("inventory_vs_demand", "inventory", "date"),
        ("campaign_effectiveness", "campaigns", "start_date"),
    ]
)

REPORT_PREVIEW = f"""{WITH_MARTS}
SELECT store_id, product_id, coalesce(sum(units_sold), 0)::DECIMAL(28,4) AS units_sold,
       (row_number() OVER (ORDER BY store_id, product_id))::INT AS sort_position
FROM inventory WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY store_id, product_id ORDER BY sort_position LIMIT 50
"""

SALES_KPIS = f"""{WITH_MARTS}, {_PERIOD_SALES}
SELECT *, CASE WHEN total_units > 0 THEN total_revenue / total_units ELSE 0 END AS avg_price
FROM period_sales
"""

INVENTORY_KPIS = f"""{WITH_MARTS}, {_DAILY_STOCK},
months AS (
    SELECT date_trunc('month', date)::DATE AS month, sum(units_sold) AS units
    FROM sales WHERE date IS NOT NULL GROUP BY 1),
snapshots AS (
    SELECT month, units, latest.date AS snapshot_date, inventory_level AS stock,
           (SELECT avg(demand_forecast) FROM daily_stock AS recent
            WHERE latest.date - recent.date BETWEEN 0 AND 30) AS demand
    FROM months ASOF LEFT JOIN daily_stock AS latest ON last_day(month) >= latest.date)
SELECT month, snapshot_date, stock AS total_inventory_units, demand AS avg_daily_demand,
       CASE WHEN demand > 0 THEN stock / demand END AS coverage_days,
       CASE WHEN units > 0 AND stock > 0 THEN units / stock END AS itr
FROM snapshots
"""

STOCK_SNAPSHOT_AS_OF = f"""{WITH_MARTS}
SELECT * FROM inventory WHERE date = (SELECT max(date) FROM inventory WHERE date <= '2024-12-31')
"""

DAILY_BY_CHANNEL = f"""{WITH_MARTS}
SELECT date, channel, {_SALES_SUMS} FROM sales WHERE date IS NOT NULL GROUP BY ALL
"""

REVENUE_BY_CHANNEL = f"""{WITH_MARTS}
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       (row_number() OVER (ORDER BY revenue DESC, channel))::INT AS sort_position
FROM (SELECT channel, {_SALES_SUMS} FROM sales WHERE date IS NOT NULL GROUP BY ALL)
"""

WEEKDAY_PATTERN = f"""{WITH_MARTS}
SELECT dayname(date) AS weekday, isodow(date)::INT AS sort_position,
       avg(revenue) AS avg_revenue, avg(units_sold) AS avg_units
FROM sales WHERE date IS NOT NULL GROUP BY ALL
"""

REVENUE_BY_CATEGORY = f"""{WITH_MARTS}
SELECT *, (row_number() OVER (ORDER BY revenue DESC, category_name))::INT AS sort_position
FROM (SELECT category_name, {_SALES_SUMS} FROM retail_sales WHERE date IS NOT NULL GROUP BY ALL)
"""

REVENUE_BY_REGION_CATEGORY = f"""{WITH_MARTS}
SELECT region_name, category_name, coalesce(sum(revenue), 0) AS revenue
FROM retail_sales WHERE date IS NOT NULL GROUP BY ALL
"""

REVENUE_PIVOT = f"""{WITH_MARTS}
SELECT category_name,
       sum(coalesce(revenue, 0)) FILTER (region_name = 'Central') AS central,
       sum(coalesce(revenue, 0)) FILTER (region_name = 'East') AS east,
       sum(coalesce(revenue, 0)) FILTER (region_name = 'North') AS north,
       sum(coalesce(revenue, 0)) FILTER (region_name = 'South') AS south,
       sum(coalesce(revenue, 0)) FILTER (region_name = 'West') AS west
FROM retail_sales
WHERE date IS NOT NULL AND region_name IN ('Central', 'East', 'North', 'South', 'West')
GROUP BY ALL
"""

INVENTORY_SERIES = f"""{WITH_MARTS}, {_DAILY_STOCK}
SELECT date, unnest(['inventory_level', 'demand_forecast', 'units_sold']) AS variable,
       unnest([inventory_level, demand_forecast, units_sold]) AS value
FROM daily_stock
"""

INVENTORY_SERIES_BY_DIMENSION = WITH_MARTS + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, {name} AS member, date, {_STOCK_SUMS}
    FROM retail_facts WHERE date IS NOT NULL AND {name} IS NOT NULL GROUP BY ALL"""
    for name in ("category", "region", "store_id")
)

_CAMPAIGN_NAMES = """
campaign_names AS (
    SELECT campaign_name, sum(revenue_during_campaign) AS revenue_during_campaign,
           coalesce(sum(total_budget), 0)::DECIMAL(22,2) AS total_budget,
           coalesce(sum(roi), 0) AS roi, coalesce(sum(duration_days), 0)::BIGINT AS duration_days
    FROM campaigns WHERE campaign_name IS NOT NULL GROUP BY 1)"""

CAMPAIGN_SUMMARY = f"""{WITH_MARTS}, {_CAMPAIGN_NAMES}
SELECT *, revenue_during_campaign::DOUBLE / nullif(total_budget, 0)::DOUBLE AS roi_calc,
       row_number() OVER (ORDER BY roi_calc DESC NULLS LAST, campaign_name) AS sort_position
FROM campaign_names
"""

CAMPAIGN_DEFAULT_CHART = f"""{WITH_MARTS}, {_CAMPAIGN_NAMES}
SELECT campaign_name, unnest(['revenue_during_campaign', 'total_budget']) AS variable,
       unnest([revenue_during_campaign, total_budget::DECIMAL(38,6)]) AS value
FROM (SELECT * FROM campaign_names ORDER BY campaign_name LIMIT 10)
"""
