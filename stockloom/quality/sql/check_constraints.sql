-- Each staged row as JSON, so that one statement can apply every table's own rules.
-- A table without rows shows no columns this way, so its findings, all zero, are not listed.
WITH staged(table_name, record) AS (
    SELECT 'org_unit', to_json(t) FROM org_unit t
    UNION ALL SELECT 'item_card', to_json(t) FROM item_card t
    UNION ALL SELECT 'item_variant', to_json(t) FROM item_variant t
    UNION ALL SELECT 'sales_price', to_json(t) FROM sales_price t
    UNION ALL SELECT 'pos_sale', to_json(t) FROM pos_sale t
    UNION ALL SELECT 'pos_status', to_json(t) FROM pos_status t
    UNION ALL SELECT 'item_ledger', to_json(t) FROM item_ledger t
    UNION ALL SELECT 'value_entry', to_json(t) FROM value_entry t
    UNION ALL SELECT 'doc_header', to_json(t) FROM doc_header t
    UNION ALL SELECT 'doc_line', to_json(t) FROM doc_line t
    UNION ALL SELECT 'lot_info', to_json(t) FROM lot_info t
    UNION ALL SELECT 'reservation_entry', to_json(t) FROM reservation_entry t
), declared(table_name, key_columns) AS (
    VALUES ('org_unit', ['company', 'unit_kind', 'store_no', 'location_code']),
           ('item_card', ['company', 'item_no']),
           ('item_variant', ['company', 'item_no', 'variant_code']),
           ('sales_price', ['company', 'item_no', 'sales_type', 'sales_code', 'starting_date',
                            'currency_code', 'variant_code', 'unit_code', 'minimum_quantity']),
           ('pos_sale', ['company', 'store_no', 'terminal_no', 'transaction_no', 'line_no']),
           ('pos_status', ['company', 'store_no', 'terminal_no', 'transaction_no', 'line_no']),
           ('item_ledger', ['company', 'entry_no']),
           ('value_entry', ['company', 'entry_no']),
           ('doc_header', ['company', 'doc_family', 'document_type', 'document_no']),
           ('doc_line', ['company', 'doc_family', 'document_type', 'document_no', 'line_no']),
           ('lot_info', ['company', 'item_no', 'variant_code', 'lot_no']),
           ('reservation_entry', ['company', 'entry_no', 'is_positive'])
), limits(column_name, longest) AS (
    VALUES ('company', 30), ('item_no', 20), ('document_no', 20), ('variant_code', 10),
           ('location_code', 10), ('store_no', 10), ('description', 100), ('web_description', 2048)
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name,
           unnest(json_extract_string(record, '$.*')) AS content
    FROM staged
)
SELECT table_name, 'not_null' AS rule, column_name,
       count(*) - count(content) AS violations, count(*) AS rows_checked
FROM cells JOIN declared USING (table_name)
WHERE list_contains(key_columns || ['row_version'], column_name)
GROUP BY ALL
UNION ALL
SELECT table_name, 'max_length', column_name, count(*) FILTER (length(content) > longest), count(*)
FROM cells JOIN limits USING (column_name)
GROUP BY ALL
UNION ALL
SELECT table_name, 'unique_key', '',
       count(*) - count(DISTINCT [json_extract(record, c) FOR c IN key_columns || ['batch_no']]),
       count(*)
FROM staged JOIN declared USING (table_name)
GROUP BY ALL
