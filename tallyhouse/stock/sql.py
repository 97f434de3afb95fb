"""DuckDB reference SQL for the stock table queries, over views named after the raw datasets.

The tests compare each query with the constant of the same name.
"""

from tallyhouse.stock.levels import COLUMNS

_PRODUCTS = "(SELECT id FROM product_master WHERE tenant = 'shared')"
_CHANNELS = "(SELECT channel_id FROM channel_skus WHERE channel_id IS NOT NULL)"

STOCK_LEVELS_LOAD = f"""
SELECT * FROM (
    SELECT * FROM stock_levels
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in COLUMNS)}
      AND product_id IN {_PRODUCTS} AND channel_id IN {_CHANNELS}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_updated_date, product_id, channel_id, amount, warehouse) = 1)
QUALIFY id = min(id) OVER (PARTITION BY last_updated_date, product_id, channel_id)
"""

STOCK_LEVELS_REFUSED = f"""
WITH checked AS (
    SELECT *, CASE {" ".join(f"WHEN {name} IS NULL THEN 'not_null:{name}'" for name in COLUMNS)}
                   WHEN product_id NOT IN {_PRODUCTS} THEN 'foreign_key:product_id'
                   WHEN channel_id NOT IN {_CHANNELS} THEN 'foreign_key:channel_id' END AS fault
    FROM stock_levels),
by_id AS (
    SELECT *, row_number() OVER (
                  PARTITION BY fault, id
                  ORDER BY last_updated_date, product_id, channel_id, amount, warehouse) > 1 AS lost
    FROM checked),
reasons AS (
    SELECT * EXCLUDE (fault, lost),
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN lost THEN 'primary_key'
                WHEN id > min(id) OVER (
                    PARTITION BY fault, lost, last_updated_date, product_id, channel_id)
                THEN 'unique_key' END AS reason
    FROM by_id)
SELECT *, count(*) AS copies FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
"""

STOCK_CONSTRAINT_CHECK = f"""
SELECT 'primary_key' AS rule, count(*) AS violations FROM (
    SELECT id FROM stock_levels WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) > 1)
UNION ALL SELECT 'unique_key', count(*) FROM (
    SELECT id FROM stock_levels
    WHERE last_updated_date IS NOT NULL AND product_id IS NOT NULL AND channel_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY last_updated_date, product_id, channel_id) > 1)
UNION ALL SELECT 'foreign_key:product_id', count(product_id) FROM stock_levels
          WHERE product_id NOT IN {_PRODUCTS}
UNION ALL SELECT 'foreign_key:channel_id', count(channel_id) FROM stock_levels
          WHERE channel_id NOT IN {_CHANNELS}
""" + "".join(
    f"UNION ALL SELECT 'not_null:{name}', count(*) FROM stock_levels WHERE {name} IS NULL\n"
    for name in COLUMNS
)
