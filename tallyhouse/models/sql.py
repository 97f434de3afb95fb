"""DuckDB reference queries for the models that have an exact result.

The queries read views named after the raw datasets. The tests compare each query with the
constant of the same name.
"""

from tallyhouse.warehouse.sql import WITH_MARTS

DEMAND_SMOOTHING_FORECAST = f"""
WITH RECURSIVE days AS MATERIALIZED ({WITH_MARTS}
    SELECT store_id, product_id, date, units_sold::DOUBLE AS units,
           row_number() OVER (PARTITION BY store_id, product_id ORDER BY date) AS step
    FROM retail_facts
    WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
      AND units_sold IS NOT NULL),
states AS (
    SELECT store_id, product_id, step, date, units AS level, 0::DOUBLE AS trend
    FROM days WHERE step = 1
    UNION ALL
    SELECT days.store_id, days.product_id, days.step, days.date,
           0.3 * units + 0.7 * (level + trend),
           0.1 * (0.3 * units + 0.7 * (level + trend) - level) + 0.9 * trend
    FROM states JOIN days
      ON days.store_id = states.store_id AND days.product_id = states.product_id
     AND days.step = states.step + 1)
SELECT store_id, product_id, step AS observations, date AS last_date, level,
       greatest(7 * level + 28 * trend, 0) AS next_week_units
FROM states QUALIFY step = max(step) OVER (PARTITION BY store_id, product_id)
"""

PRICE_ELASTICITY = f"""{WITH_MARTS},
sold AS (
    SELECT *, price::DOUBLE * (100 - coalesce(discount, 0)) / 100 AS net_price FROM retail_facts
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND units_sold > 0 AND net_price > 0),
centred AS (
    SELECT category, ln(net_price) - avg(ln(net_price)) OVER series AS x,
           ln(units_sold) - avg(ln(units_sold)) OVER series AS y
    FROM sold WINDOW series AS (PARTITION BY category, store_id, product_id))
SELECT category, count(*) AS observations,
       CASE WHEN count(*) >= 30 AND max(abs(x)) > 1e-12
            THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY category
"""
