"""The seller feed queries stated in DuckDB SQL, over views named like the raw datasets.

The tests compare each query with the constant of the same name.
"""

# Both reports matched to the catalogue, for other statements to continue.
WITH_FEEDS = """
WITH listings AS (
    SELECT project, mp_id AS product_id, if(project = 'project4', barcode, mp_sku) AS product_sku,
           product_name
    FROM seller_catalog),
order_rows AS (
    SELECT project, run_date, nm_id AS product_id, dt::DATE AS order_date,
           orders_count AS orders_amount, orders_sum_rub AS orders_revenue,
           buyouts_count AS sales_amount, buyouts_sum_rub AS sales_revenue
    FROM orders_report WHERE run_date - dt::DATE BETWEEN 1 AND 46),
order_pairs AS (
    SELECT *, count(*) OVER (PARTITION BY project, run_date, order_date, product_sku) AS key_rows
    FROM order_rows JOIN listings USING (project, product_id) WHERE product_sku IS NOT NULL),
loaded_orders AS (
    SELECT * FROM order_pairs QUALIFY max(key_rows) OVER (PARTITION BY project, run_date) = 1),
sale_totals AS (
    SELECT *, count(*) OVER (PARTITION BY project, run_date, sale_date, product_sku) AS key_rows
    FROM (SELECT project, run_date, sale_date::DATE AS sale_date, product_sku, product_name,
                 coalesce(sum(products_count), 0)::BIGINT AS sales_amount,
                 coalesce(sum(order_cost), 0)::DECIMAL(28,2) AS sales_revenue
          FROM sales_report JOIN listings USING (project, product_id)
          WHERE sale_date IS NOT NULL AND product_sku IS NOT NULL AND product_name IS NOT NULL
          GROUP BY ALL)),
loaded_sales AS (
    SELECT * FROM sale_totals QUALIFY max(key_rows) OVER (PARTITION BY project, run_date) = 1),
known_skus AS (
    SELECT DISTINCT tenant AS project, sku AS product_sku, true AS is_known
    FROM channel_skus WHERE channel_id = 1),
listed_products AS (
    SELECT project, product_id, count(product_sku) AS skus FROM listings GROUP BY ALL)
"""

SELLER_DAILY_RUN = f"""{WITH_FEEDS},
offers AS (
    SELECT *, max(key_rows) OVER (PARTITION BY feed, project, run_date) = 1 AS is_loaded
    FROM (SELECT 'orders' AS feed, project, run_date, order_date AS day, product_sku, key_rows
          FROM order_pairs
          UNION ALL
          SELECT 'sales', project, run_date, sale_date, product_sku, key_rows FROM sale_totals)),
applied AS (
    SELECT *, run_date = min(run_date) FILTER (is_loaded)
                         OVER (PARTITION BY feed, project, day, product_sku) AS is_new
    FROM offers),
deliveries AS (
    SELECT project, run_date, 'orders' AS feed, count(*) AS input_rows
    FROM orders_report GROUP BY ALL
    UNION ALL SELECT project, run_date, 'sales', count(*) FROM sales_report GROUP BY ALL)
SELECT project, run_date, feed, input_rows, count(day) AS offered_rows,
       if(bool_or(NOT is_loaded), 'skipped', 'loaded') AS status,
       count(*) FILTER (is_loaded AND is_new) AS inserted_rows,
       count(*) FILTER (is_loaded AND NOT is_new) AS updated_rows
FROM deliveries LEFT JOIN applied USING (project, run_date, feed) GROUP BY ALL
"""

ORDERS_FEED_LOAD = f"""{WITH_FEEDS}
SELECT order_date, product_sku, product_name, project AS project_name, 'WB' AS channel_shortname,
       orders_amount, orders_revenue, sales_amount, sales_revenue,
       project = 'project4' AS use_barcodes
FROM loaded_orders
QUALIFY run_date = max(run_date) OVER (PARTITION BY project, order_date, product_sku)
"""

SALES_FEED_LOAD = f"""{WITH_FEEDS}
SELECT sale_date, product_sku, product_name, project AS project_name, 'WB' AS channel_shortname,
       sales_amount, sales_revenue, project = 'project4' AS use_barcodes
FROM loaded_sales
QUALIFY run_date = max(run_date) OVER (PARTITION BY project, sale_date, product_sku)
"""

ORDERS_REPORT_EXPORT = f"""{WITH_FEEDS}
SELECT project, order_date, product_sku, orders_amount, orders_revenue, sales_amount, sales_revenue
FROM order_pairs
JOIN (SELECT project, max(run_date) AS run_date FROM orders_report GROUP BY 1)
     USING (project, run_date)
"""

UNKNOWN_SKU_ORDERS = f"""{WITH_FEEDS}
SELECT project, run_date, order_date, product_sku, product_name, orders_amount, orders_revenue,
       sales_amount, sales_revenue
FROM loaded_orders ANTI JOIN known_skus USING (project, product_sku)
"""

SKU_STATISTICS_REPORT = f"""{WITH_FEEDS},
lines AS (
    SELECT * FROM order_pairs LEFT JOIN known_skus USING (project, product_sku)
    UNION ALL BY NAME
    SELECT * FROM order_rows LEFT JOIN listed_products USING (project, product_id)
    WHERE coalesce(skus, 0) = 0),
classed AS (
    SELECT *, product_sku IS NULL AS unmatched,
           product_sku IS NOT NULL AND is_known IS NULL AS unregistered
    FROM lines)
SELECT 'WB' AS channel_shortname, project, run_date,
       count(DISTINCT product_sku) AS sku_count,
       count(DISTINCT product_sku) FILTER (is_known) AS known_skus,
       count(DISTINCT product_sku) FILTER (unregistered) AS unknown_skus,
       count(product_sku) AS order_rows,
       count(*) FILTER (unregistered) AS unknown_rows,
       coalesce(sum(orders_revenue) FILTER (NOT unmatched), 0) AS orders_revenue,
       coalesce(sum(orders_revenue) FILTER (unregistered), 0) AS unknown_revenue,
       count(DISTINCT product_id) FILTER (unmatched) AS unmatched_products,
       count(*) FILTER (unmatched) AS unmatched_rows,
       coalesce(sum(orders_revenue) FILTER (unmatched), 0) AS unmatched_revenue,
       count(*) FILTER (key_rows > 1) AS repeated_rows,
       known_skus / nullif(sku_count, 0) AS known_share,
       if(repeated_rows > 0, 'skipped', 'loaded') AS status
FROM classed GROUP BY project, run_date
"""

ORDERS_DUPLICATE_KEYS = f"""{WITH_FEEDS}
SELECT project, run_date, order_date, product_sku, product_id::VARCHAR AS product_id, product_name,
       orders_amount, orders_revenue, key_rows
FROM order_pairs WHERE key_rows > 1
"""

FEED_UNMATCHED_PRODUCTS = f"""{WITH_FEEDS}
SELECT feed, project, run_date, product_id, if(skus = 0, 'no_sku', 'not_in_catalog') AS reason,
       count(*) AS row_count, coalesce(sum(revenue), 0)::DECIMAL(28,2) AS revenue
FROM (SELECT 'orders' AS feed, project, run_date, nm_id AS product_id, orders_sum_rub AS revenue
      FROM orders_report
      UNION ALL
      SELECT 'sales', project, run_date, product_id, if(sale_date IS NULL, 0, order_cost)
      FROM sales_report)
LEFT JOIN listed_products USING (project, product_id)
WHERE coalesce(skus, 0) = 0 GROUP BY ALL
"""

BUYOUT_RECONCILIATION = """
SELECT project, run_date, product_id, coalesce(ordered, 0)::BIGINT AS orders_amount,
       coalesce(bought, 0)::BIGINT AS buyouts_amount, coalesce(sold, 0)::BIGINT AS sold_amount,
       buyouts_amount - sold_amount AS difference,
       CASE WHEN orders_amount > 0 THEN buyouts_amount / orders_amount END AS buyout_rate
FROM (SELECT project, run_date, nm_id AS product_id, sum(orders_count) AS ordered,
             sum(buyouts_count) AS bought
      FROM orders_report
      WHERE run_date - dt::DATE BETWEEN 1 AND 46 AND nm_id IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT project, run_date, product_id,
                  sum(products_count) FILTER (sale_date IS NOT NULL) AS sold
           FROM sales_report
           WHERE run_date - order_date::DATE BETWEEN 1 AND 46 AND product_id IS NOT NULL
           GROUP BY ALL) USING (project, run_date, product_id)
"""

ORDERS_RESTATEMENT_BY_AGE = f"""{WITH_FEEDS},
figures AS (
    SELECT project, product_id, order_date, run_date, coalesce(sum(orders_amount), 0) AS orders,
           coalesce(sum(sales_amount), 0) AS buyouts
    FROM order_rows WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT earlier.project, (earlier.run_date - earlier.order_date)::INT AS age_days,
       count(*) AS restated_figures,
       count(*) FILTER (later.orders <> earlier.orders OR later.buyouts <> earlier.buyouts)
           AS changed_figures,
       changed_figures / restated_figures AS changed_share,
       sum(later.orders - earlier.orders)::BIGINT AS orders_change,
       sum(later.buyouts - earlier.buyouts)::BIGINT AS buyouts_change
FROM figures AS earlier ASOF JOIN figures AS later
  ON later.project = earlier.project AND later.product_id = earlier.product_id
 AND later.order_date = earlier.order_date AND earlier.run_date < later.run_date
GROUP BY 1, 2
"""


def _unnest_items_sql(endpoint: str, field: str) -> str:
    return f"""(
    SELECT project, run_date, page_id,
           unnest(json_extract(if(json_valid(body), body, NULL), '$.{field}[*]')) AS item
    FROM api_pages WHERE endpoint = '{endpoint}')"""


_VALID_REQUESTS = """(
    SELECT DISTINCT project, run_date, try_cast(requested AS BIGINT) AS id
    FROM (SELECT project, run_date, unnest(requested_skus) AS requested
          FROM api_pages WHERE endpoint = 'stocks')
    WHERE regexp_full_match(requested, '[0-9]*[1-9][0-9]*'))"""

PRODUCT_CATALOG_EXTRACT = f"""
SELECT project, run_date, item ->> 'sku' AS mp_id, item ->> 'barcode' AS barcode,
       item ->> 'offer_id' AS mp_sku, item ->> 'name' AS product_name
FROM {_unnest_items_sql("products", "result")}
"""

# Every record of the postings reports, with its time as an instant.
POSTINGS = """
WITH reports AS (
    SELECT project, run_date, endpoint[-3:] AS delivery_schema,
           string_split(body, chr(10)) AS lines
    FROM api_pages WHERE endpoint IN ('postings_fbo', 'postings_fbs')),
records AS (
    SELECT * EXCLUDE (lines), string_split(lines[1], ';') AS names, unnest(lines[2:]) AS line
    FROM reports),
parsed AS (
    SELECT *, map(names, [
        nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')
        FOR raw IN list_resize(regexp_extract_all(line || ';', '("([^"]|"")*"|[^;]*);', 1),
                               len(names))]) AS field
    FROM records WHERE line <> '')
SELECT project, run_date, delivery_schema, try_cast(field['posting_id'] AS BIGINT) AS posting_id,
       try_cast(field['processed_at'] AS TIMESTAMPTZ) AS processed_at,
       field['offer_id'] AS offer_id, try_cast(field['quantity'] AS INT) AS quantity,
       try_cast(field['amount'] AS DECIMAL(12,2)) AS amount, field['warehouse'] AS warehouse,
       field['carrier'] AS carrier
FROM parsed
"""

POSTINGS_REPORT = f"""
SELECT * FROM (
    SELECT * REPLACE (processed_at AT TIME ZONE 'Europe/Moscow' AS processed_at) FROM ({POSTINGS}))
WHERE processed_at >= run_date - 46 AND processed_at < run_date
"""

STOCK_BY_SKU = f"""
SELECT project, run_date, item ->> 'offer_id' AS sku,
       coalesce(sum((item ->> 'available_stock_count')::BIGINT), 0)::BIGINT AS amount, 'OZ' AS mp
FROM (SELECT *, (item ->> 'sku')::BIGINT AS id FROM {_unnest_items_sql("stocks", "items")})
JOIN {_VALID_REQUESTS} USING (project, run_date, id)
WHERE (item ->> 'offer_id') IS NOT NULL GROUP BY ALL
"""

STOCK_CALL_STATUS = f"""
SELECT project, run_date, count(*) AS page_count,
       count(*) FILTER (NOT coalesce(json_valid(body), false)) AS unreadable_pages,
       count(*) FILTER (json_valid(body) AND items IS NULL) AS empty_pages,
       coalesce(sum(items), 0)::BIGINT AS item_count,
       CASE WHEN count(valid_ids) = 0 THEN 'no_valid_id'
            WHEN least(sum(ids), sum(offers), sum(amounts)) = 0 THEN 'missing_field' END AS error
FROM api_pages
LEFT JOIN (SELECT page_id, count(*) AS items, count(item ->> 'offer_id') AS offers,
                  count(item ->> 'sku') AS ids, count(item ->> 'available_stock_count') AS amounts
           FROM {_unnest_items_sql("stocks", "items")} GROUP BY 1) USING (page_id)
LEFT JOIN (SELECT project, run_date, count(*) AS valid_ids FROM {_VALID_REQUESTS} GROUP BY ALL)
          USING (project, run_date)
WHERE endpoint = 'stocks' GROUP BY project, run_date
"""

SELLER_PAGES_DAILY_RUN = f"""
WITH products AS (
    SELECT DISTINCT ON (project, sku) project, mp_sku AS sku, product_name
    FROM ({PRODUCT_CATALOG_EXTRACT}) WHERE mp_sku IS NOT NULL ORDER BY run_date DESC, product_name),
days AS (
    SELECT project, offer_id AS sku, processed_at::DATE AS date, run_date,
           sum(quantity) AS quantity, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM ({POSTINGS_REPORT})) WHERE offer_id IS NOT NULL GROUP BY ALL),
latest_days AS (SELECT DISTINCT ON (project, sku, date) * FROM days ORDER BY run_date DESC),
stock AS (
    SELECT DISTINCT ON (project, sku) project, sku, run_date AS stock_date, amount AS stock_amount
    FROM ({STOCK_BY_SKU}) ORDER BY run_date DESC)
SELECT project, sku, product_name, stock_date, stock_amount,
       coalesce(sum(quantity), 0)::BIGINT AS orders_amount,
       coalesce(sum(amount), 0)::DECIMAL(38,2) AS orders_revenue,
       stock_amount / nullif(greatest(
           sum(quantity) FILTER (stock_date - date BETWEEN 1 AND 30) / 30, 0), 0) AS coverage_days
FROM products FULL JOIN stock USING (project, sku) FULL JOIN latest_days USING (project, sku)
GROUP BY 1, 2, 3, 4, 5
"""
