"""DuckDB reference SQL for the incremental feed load, over views named after the raw datasets.

The tests compare each query with the constant of the same name.
"""

from tallyhouse.partner import sql as partner
from tallyhouse.partner.sales import KEY_COLUMNS
from tallyhouse.recruiting import sql as recruiting
from tallyhouse.recruiting.entities import ENTITIES
from tallyhouse.stock import sql as stock

# CTEs that shadow the raw dataset views, restricting them to the rows of the first load.
_WITH_FIRST_LOAD = """
WITH partner_batch AS (FROM main.partner_batch WHERE batch_id % 2 = 0),
stock_levels AS (FROM main.stock_levels WHERE last_updated_date < '2024-10-01'),
recruiting_records AS (FROM main.recruiting_records WHERE run_date < '2024-10-01')"""


def _build_incremental_counts_sql(
    table: str, source: str, load_sql: str, key_columns: list[str]
) -> str:
    """Build SQL for a table's counts in both runs by diffing the first load against a full load."""
    keys = ", ".join(key_columns)
    return f"""(
    WITH early AS ({_WITH_FIRST_LOAD} FROM ({load_sql})), late AS ({load_sql}),
    counts AS (SELECT
        ({_WITH_FIRST_LOAD} SELECT count(*) FROM {source}) AS early_input,
        (SELECT count(*) FROM {source}) AS all_input,
        (SELECT count(*) FROM early) AS early_rows, (SELECT count(*) FROM late) AS late_rows,
        (SELECT count(*) FROM (SELECT {keys} FROM late EXCEPT SELECT {keys} FROM early))
            AS new_keys,
        (SELECT count(*) FROM (FROM late EXCEPT FROM early)) AS new_rows)
    SELECT 1 AS run_no, '{table}' AS table_name, early_input AS input_rows,
           early_rows AS inserted_rows, 0::BIGINT AS changed_rows, early_rows AS stored_rows
    FROM counts
    UNION ALL
    SELECT 2, '{table}', all_input - early_input, new_keys, new_rows - new_keys, late_rows
    FROM counts)"""


FEEDS_INCREMENTAL_RUN = " UNION ALL ".join(
    [
        _build_incremental_counts_sql(
            "partner_sales", "partner_batch", partner.PARTNER_SALES_LOAD, KEY_COLUMNS
        ),
        _build_incremental_counts_sql(
            "stock_levels", "stock_levels", stock.STOCK_LEVELS_LOAD, ["id"]
        ),
        *[
            _build_incremental_counts_sql(
                entity.table,
                f"recruiting_records WHERE entity = '{entity.name}'",
                getattr(recruiting, f"{entity.table.upper()}_LOAD"),
                entity.key,
            )
            for entity in ENTITIES
        ],
    ]
)
