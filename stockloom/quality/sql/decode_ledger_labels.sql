-- Labels are decoded by eating them from the left, an escape or a character at a time.
WITH RECURSIVE decoding(raw, done, rest) AS (
    SELECT DISTINCT raw, '', raw
    FROM (SELECT unnest([entry_type, document_type]) AS raw FROM load_item_ledger)
    UNION ALL
    SELECT raw,
           done || CASE WHEN code IS NULL THEN rest[1]
                        WHEN code BETWEEN 55296 AND 57343 THEN rest[:7]
                        ELSE chr(code) END,
           rest[if(code IS NULL, 2, 8):]
    FROM (SELECT *,
                 try_cast('0x' || regexp_extract(rest, '^_x([[:xdigit:]]{4})_', 1) AS INT) AS code
          FROM decoding WHERE rest <> '')
), cleaned AS (
    SELECT raw, trim(done, ' ') AS plain FROM decoding WHERE rest = ''
)
SELECT company,
       regexp_replace(coalesce(t.plain, ''), '^(Positive|Negative) Adjmt\.$', '\1 Adjustment')
           AS entry_type,
       coalesce(d.plain, '') AS document_type,
       count(*) AS entries,
       count(DISTINCT [e.entry_type, e.document_type]) AS spellings,
       sum(coalesce(quantity, 0))::DECIMAL(28, 4) AS quantity
FROM load_item_ledger e
LEFT JOIN cleaned t ON t.raw = e.entry_type
LEFT JOIN cleaned d ON d.raw = e.document_type
GROUP BY ALL
