"""DuckDB reference queries for testing the generation jobs that use no random numbers."""

from __future__ import annotations

from shelfspark.plans.sql_fragments import LEDGER_COLUMNS, LEDGER_HIGH_WATERMARK

_NEXT_ID = """(SELECT coalesce(max(transaction_id), 0) FROM retail_transactions)
    + row_number() OVER (ORDER BY order_id)"""

DERIVE_TRANSACTIONS = f"""
SELECT {_NEXT_ID} AS transaction_id, {LEDGER_COLUMNS}
FROM (SELECT *, unnest([1, 2]) FROM retail_orders)
WHERE order_id > {LEDGER_HIGH_WATERMARK}
    AND (SELECT count(*) FROM retail_transactions) < 2 * (SELECT count(*) FROM retail_orders)
"""

BACKFILL_TRANSACTIONS = f"""
SELECT {_NEXT_ID} AS transaction_id, {LEDGER_COLUMNS}
FROM (SELECT *, unnest([1, 2]) AS copy FROM retail_orders)
LEFT JOIN (SELECT order_id, count(*) AS posted FROM retail_transactions GROUP BY 1) USING (order_id)
WHERE order_id <= (SELECT max(order_id) FROM retail_transactions) AND copy > coalesce(posted, 0)
"""

ASSIGN_FAMILY_CODES = """
WITH prefixed AS (
    SELECT template_id, concat_ws('_',
        coalesce(b.abbreviation, upper(brand[:4])),
        CASE category WHEN 'Food & Beverages' THEN 'FB' WHEN 'Personal Care' THEN 'PC'
            WHEN 'Home Care' THEN 'HC' WHEN 'Snacks' THEN 'SN' WHEN 'Baby & Childcare' THEN 'BC'
            WHEN 'Health' THEN 'HE' ELSE 'XX' END,
        coalesce(s.abbreviation, replace(upper(sub_category[:8]), ' ', ''))) AS prefix
    FROM pack_templates
    LEFT JOIN code_abbreviations b ON b.kind = 'brand' AND b.full_name = brand
    LEFT JOIN code_abbreviations s ON s.kind = 'sub_category' AND s.full_name = sub_category)
SELECT template_id,
    printf('%s_%04d', prefix, row_number() OVER (PARTITION BY prefix ORDER BY template_id))
        AS psku_code
FROM prefixed
"""

ASSIGN_SKU_CODES = f"""
WITH packs AS (
    SELECT *, generate_subscripts(sizes, 1)::INT AS pack_no, unnest(sizes) AS size
    FROM pack_templates JOIN ({ASSIGN_FAMILY_CODES}) USING (template_id)),
stems AS (
    SELECT template_id, pack_no, psku_code, concat(psku_code, '_VAR_',
        if(size <> 0 AND unit <> 'PC', trunc(size)::BIGINT || unit, ''), '_',
        if(size <> 0 AND unit = 'PC', printf('PC%03d', trunc(size)::BIGINT), ''),
        if(flavour <> '', '_' || upper(flavour[:3]), '')) AS stem
    FROM packs WHERE size IS NOT NULL AND base_prices[pack_no] IS NOT NULL)
SELECT * EXCLUDE (stem),
    printf('%s_%04d', stem, row_number() OVER (PARTITION BY stem ORDER BY pack_no)) AS sku_code
FROM stems
"""
