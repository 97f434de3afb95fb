"""DuckDB reference SQL for the product master queries, over views named after the raw datasets.

The tests compare each query with the constant of the same name.
"""

# Common table expressions reused by other queries.
SHARED_LISTINGS = """
shared_listings AS (
    SELECT DISTINCT listed.tenant, channel_id, sku, shared.id AS product_id
    FROM channel_skus AS listed
    JOIN product_master AS own ON own.tenant = listed.tenant AND own.id = listed.product_id
    JOIN product_master AS shared ON shared.tenant = 'shared' AND shared.id = own.cross_project_id
    WHERE sku IS NOT NULL AND channel_id IS NOT NULL),
partner_bridge AS (
    SELECT DISTINCT sku AS ga_sku, product_id FROM shared_listings WHERE channel_id = 8)"""

SKU_BRIDGE = f"""
WITH {SHARED_LISTINGS}
SELECT *, count(*) OVER (PARTITION BY ga_sku) AS product_count FROM partner_bridge
"""

PRODUCT_IDENTITY_GROUPS = f"""
WITH RECURSIVE {SHARED_LISTINGS},
spokes AS (
    SELECT product_id AS a, min(product_id) OVER (PARTITION BY channel_id, sku) AS b
    FROM shared_listings),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reach (product_id, origin) AS (
    SELECT id, id FROM product_master WHERE tenant = 'shared'
    UNION
    SELECT b, origin FROM reach JOIN links ON a = product_id WHERE origin < b)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY product_id
"""
