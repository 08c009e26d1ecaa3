"""What each load returns, stated as plain SQL for DuckDB. The tests compare the two."""

from __future__ import annotations

from shelfspark.plans.sql_fragments import (
    ALLOWED_PAIRS,
    IN_RANGE,
    VALIDATED_TABLE_CTES,
    MISSING_REQUIRED,
    LINE_VALUE_COLUMNS,
    LISTED_BRANDS,
    VALID_DELIVERY,
)
from shelfspark.schema import (
    CSV_SOURCES,
    ORDERS,
    PRODUCTS,
    STAR_TABLES,
    STORES,
    TRANSACTIONS,
    Table,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'
_TYPE_PATTERNS = {
    "long": "-?[0-9]+",
    "integer": "-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _column_list(table: Table) -> str:
    return ", ".join(table.supplied_columns)


def _validation_sql(table: Table) -> str:
    """Every record for the table with its values, its own ``fault`` and its overall ``reason``."""
    values = []
    fits = [f"len(fields) = {len(table.supplied_columns)}"]
    for position, field in enumerate(table.supplied_schema, start=1):
        text = f"fields[{position}]"
        kind = field.dataType.typeName()
        values.append(
            f"TRY_CAST({text} AS {field.dataType.simpleString()}) AS {field.name}"
        )
        if kind in _TYPE_PATTERNS:
            in_range = (
                f"year({field.name}) > 0"
                if kind == "date"
                else f"{field.name} IS NOT NULL"
            )
            spelled = f"regexp_full_match({text}, '{_TYPE_PATTERNS[kind]}')"
            fits.append(f"({text} IS NULL OR {spelled} AND {in_range})")
    repeats = [
        f"{key} IN (SELECT {key} FROM {table.input_name}) "
        f"OR record_id > min(record_id) FILTER (well_formed) OVER (PARTITION BY {key})"
        for key in table.keys
    ]
    has_no_order = "order_id NOT IN (SELECT order_id FROM retail_orders)"
    orphan = has_no_order if table.foreign_key else "false"
    return f"""(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(record || ',', '(({_FIELD_PATTERN}),)*') THEN
            [if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, ''))
             FOR f IN regexp_extract_all(record || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
        FROM {CSV_SOURCES[table].name} WHERE record_no <> 1),
    typed AS (SELECT *, {", ".join(values)} FROM split),
    formed AS (SELECT *, coalesce({" AND ".join(fits)}, false) AS well_formed FROM typed)
    SELECT *,
        CASE WHEN NOT well_formed THEN 'format'
            WHEN {MISSING_REQUIRED[table.name]} THEN 'missing'
            WHEN NOT ({IN_RANGE[table.name]}) THEN 'range' END AS fault,
        coalesce(fault, CASE WHEN {" OR ".join(repeats)} THEN 'duplicate'
            WHEN {orphan} THEN 'orphan' END) AS reason
    FROM formed)"""


def _load_sql(table: Table) -> str:
    return f"""
    SELECT {_column_list(table)} FROM {_validation_sql(table)}
    QUALIFY count(reason) OVER (PARTITION BY load_id) = 0"""


def _merge_sql(table: Table, winners: str) -> str:
    columns = _column_list(table)
    key = table.keys[0]
    stored = table.input_name
    return f"""
    WITH changes AS (SELECT {columns} FROM ({winners}) EXCEPT SELECT {columns} FROM {stored})
    SELECT *, if({key} IN (SELECT {key} FROM {stored}), 'updated', 'inserted') AS action
    FROM changes
    UNION ALL SELECT {columns}, 'unchanged' FROM {stored} ANTI JOIN changes USING ({key})"""


LOAD_PRODUCT_CSV = _load_sql(PRODUCTS)
LOAD_STORE_CSV = _load_sql(STORES)
LOAD_TRANSACTION_CSV = _load_sql(TRANSACTIONS)

_ALL_RECORDS = " UNION ALL ".join(
    f"SELECT '{source.name}' AS source, record_id, load_id, record_no, reason, record "
    f"FROM {_validation_sql(table)}"
    for table, source in CSV_SOURCES.items()
)

CSV_REJECT_REPORT = f"SELECT * FROM ({_ALL_RECORDS}) WHERE reason IS NOT NULL"

COMMIT_CSV_LOADS = f"""
SELECT load_id, count(source) AS records, count(reason) AS bad_records,
    bad_records = 0 AS committed,
    if(committed, count(*) FILTER (source = 'product_csv'), 0) AS products_added,
    if(committed, count(*) FILTER (source = 'store_csv'), 0) AS stores_added,
    if(committed, count(*) FILTER (source = 'transaction_csv'), 0) AS transactions_added
FROM ({" UNION ".join(f"SELECT load_id FROM {source.name}" for source in CSV_SOURCES.values())})
LEFT JOIN ({_ALL_RECORDS}) USING (load_id) GROUP BY load_id
"""

UPSERT_PRODUCT_CATALOG = _merge_sql(
    PRODUCTS,
    f"""
    WITH winners AS (
        SELECT * FROM {_validation_sql(PRODUCTS)} WHERE fault IS NULL
        QUALIFY record_id = max(record_id) OVER (PARTITION BY product_id)),
    owners AS (
        SELECT product_id, sku_code FROM winners
        UNION SELECT product_id, sku_code FROM retail_products)
    SELECT * FROM winners ANTI JOIN owners
        ON owners.sku_code = winners.sku_code AND owners.product_id <> winners.product_id""",
)

MERGE_ORDER_FEED = _merge_sql(
    ORDERS,
    f"""
    SELECT * FROM order_feed WHERE {VALID_DELIVERY}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_id DESC) = 1""",
)

SCREEN_ORDER_FEED = f"""
WITH deliveries AS (
    SELECT delivery_id, order_id, copies, concat_ws(',',
        if({MISSING_REQUIRED["orders"]}, 'missing', NULL),
        if(order_date NOT BETWEEN '2023-06-01' AND '2025-12-31', 'date', NULL),
        if(quantity < 1, 'quantity', NULL), if(total_value <= 0, 'value', NULL),
        if(store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM retail_stores),
            'store', NULL)) AS broken
    FROM (SELECT *, count(*) AS copies FROM order_feed GROUP BY ALL)),
judged AS (
    SELECT delivery_id, order_id, copies,
        if(broken = '' AND (order_id IN (SELECT order_id FROM retail_orders)
            OR delivery_id > min(delivery_id) FILTER (broken = '') OVER (PARTITION BY order_id)),
            'duplicate', broken) AS violations
    FROM deliveries)
SELECT *, violations = '' AS accepted FROM judged
"""

_EXPORTED_COLUMNS = ", ".join(
    f"nullif({f.name}, '') AS {f.name}" if f.dataType.typeName() == "string" else f.name
    for f in PRODUCTS.supplied_schema
)
EXPORT_CATALOG_CSV = f"SELECT {_EXPORTED_COLUMNS} FROM retail_products"

LOAD_BRAND_POLICY = f"""
SELECT DISTINCT brand, category FROM {LISTED_BRANDS} LEFT JOIN {ALLOWED_PAIRS} USING (brand)
"""

LOAD_BRAND_DETAILS = """
SELECT DISTINCT entry.key AS brand,
    unnest(if(len(entry.value.sub_brands) > 0, entry.value.sub_brands, [NULL])) AS sub_brand,
    entry.value.focus AS focus
FROM (SELECT unnest(map_entries(from_json(content -> 'brand_details',
        '"MAP(VARCHAR, STRUCT(sub_brands VARCHAR[], focus VARCHAR))"'))) AS entry
      FROM brand_policy WHERE json_valid(content))
"""

SETUP_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, {position} AS position, "
    f"'{field.dataType.simpleString()}' AS data_type, count(*) AS table_rows, "
    f"count({'*' if field.name == 'created_timestamp' else field.name}) AS filled_rows "
    f"FROM {table.input_name}"
    for table in STAR_TABLES
    for position, field in enumerate(table.schema, start=1)
)


def _csv_record_expr(table: Table) -> str:
    fields = [
        f"""if(regexp_matches({name}::VARCHAR, '^$|[,"\\r\\n]'),
            '"' || replace({name}::VARCHAR, '"', '""') || '"', coalesce({name}::VARCHAR, ''))"""
        for name in table.supplied_columns
    ]
    return " || ',' || ".join(fields)


TRANSFER_WAREHOUSE_BY_CSV = VALIDATED_TABLE_CTES + " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, {table.keys[0]} AS row_id, {_csv_record_expr(table)} AS record "
    f"FROM {table.name} WHERE reason IS NULL"
    for table in STAR_TABLES
)

ORDER_CHANGE_LOG = f"""
WITH versions AS (
    SELECT DISTINCT delivery_id, order_id, {LINE_VALUE_COLUMNS} FROM order_feed WHERE {VALID_DELIVERY}
    UNION ALL SELECT NULL, order_id, {LINE_VALUE_COLUMNS} FROM retail_orders),
steps AS (
    SELECT *, struct_pack({LINE_VALUE_COLUMNS}) AS line,
        lag(line) OVER (PARTITION BY order_id ORDER BY delivery_id NULLS FIRST) AS was
    FROM versions)
SELECT delivery_id, order_id, row_number() OVER history AS change_no,
    if(was IS NULL, 'inserted', 'updated') AS action, {LINE_VALUE_COLUMNS},
    {", ".join(f"was.{name} AS old_{name}" for name in LINE_VALUE_COLUMNS.split(", "))},
    lead(delivery_id) OVER history IS NULL AS latest
FROM steps WHERE delivery_id IS NOT NULL AND line IS DISTINCT FROM was
WINDOW history AS (PARTITION BY order_id ORDER BY delivery_id)
"""

REFRESH_WAREHOUSE = f"""
WITH winners AS (
    SELECT order_id, {LINE_VALUE_COLUMNS} FROM order_feed WHERE {VALID_DELIVERY}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_id DESC) = 1),
stored AS (SELECT order_id, {LINE_VALUE_COLUMNS} FROM retail_orders),
merged AS (FROM winners UNION ALL FROM stored ANTI JOIN winners USING (order_id)),
ledger AS (
    SELECT order_id, store_id, product_id, date AS order_date, quantity, value AS total_value,
        row_number() OVER (PARTITION BY order_id ORDER BY transaction_id) AS nth
    FROM retail_transactions),
lines AS (SELECT false AS is_new, * FROM stored UNION ALL SELECT true, * FROM merged),
versions AS (
    SELECT 'orders' AS table_name, is_new, order_id::VARCHAR AS key, order_date AS day,
        total_value AS amount, ({LINE_VALUE_COLUMNS})::VARCHAR AS content
    FROM lines
    UNION ALL
    SELECT 'transactions', is_new, order_id || ' ' || nth, order_date, total_value,
        ({LINE_VALUE_COLUMNS})::VARCHAR
    FROM (SELECT false AS is_new, * FROM ledger
          UNION ALL SELECT true, *, unnest([1, 2]) FROM merged)
    UNION ALL
    SELECT 'summary', is_new, concat_ws(' ', day, store_id, category), day, sum(total_value),
        (count(*), sum(quantity), sum(total_value))::VARCHAR
    FROM (SELECT *, date_trunc('month', order_date)::DATE AS day FROM lines)
    JOIN retail_products USING (product_id) GROUP BY is_new, day, store_id, category),
compared AS (
    SELECT table_name, arg_max(day, is_new::INT) AS day, arg_max(amount, is_new::INT) AS amount,
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN NOT bool_or(is_new) THEN 'deleted'
            WHEN min(content) = max(content) THEN 'unchanged' ELSE 'updated' END AS action
    FROM versions GROUP BY table_name, key)
SELECT table_name, date_trunc('month', day)::DATE AS month, action, count(*) AS row_count,
    sum(amount) AS amount
FROM compared GROUP BY ALL
"""
