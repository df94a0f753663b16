-- Stock on hand and on order at twenty places. A product would have forty, so it is worked out in
-- whole units of the last place, from the upper and the lower digits of each factor.
WITH costs AS (
    SELECT company, location_code, item_no, variant_code, ledger_entry_no AS entry_no,
           sum(cost_actual::DECIMAL(38, 20)) AS actual,
           sum(cost_expected::DECIMAL(38, 20)) AS expected
    FROM load_value_entry
    GROUP BY ALL
), awaited AS (
    SELECT l.*
    FROM load_purchase_line l JOIN load_purchase_header USING (company, document_type, document_no)
    WHERE outstanding_quantity > 0 AND document_type = 'Order' AND status = 'Released'
      AND retail_status IN ('New', 'Part. receipt', 'Sent')
), factors AS (
    SELECT *, replace(outstanding_quantity::DECIMAL(38, 20)::VARCHAR, '.', '')::HUGEINT AS a,
           replace(abs(factor)::DECIMAL(38, 20)::VARCHAR, '.', '')::HUGEINT AS b,
           10000000000::HUGEINT AS cut
    FROM (SELECT *, unnest([unit_cost, unit_price]) AS factor, unnest([true, false]) AS is_cost
          FROM awaited)
), parts AS (
    SELECT company, location_code, item_no, variant_code, quantity, remaining_quantity, actual,
           expected
    FROM load_item_ledger
    LEFT JOIN costs USING (company, location_code, item_no, variant_code, entry_no)
    UNION ALL BY NAME
    SELECT company, location_code, item_no, variant_code, outstanding_quantity, is_cost,
           (sign(factor) * ((a // cut) * (b // cut) + (
               (a // cut) * (b % cut) + (a % cut) * (b // cut) + (a % cut) * (b % cut) // cut
               + cut // 2) // cut))::DECIMAL(38, 0) * 0.00000000000000000001 AS line_value
    FROM factors
)
SELECT company, location_code, item_no, variant_code,
       sum(quantity::DECIMAL(38, 20)) AS qty_on_hand,
       sum(remaining_quantity::DECIMAL(38, 20)) AS qty_remaining,
       sum(actual) AS cost_actual, sum(expected) AS cost_expected,
       sum(actual + expected) AS cost_total,
       sum(outstanding_quantity::DECIMAL(38, 20)) FILTER (is_cost) AS qty_on_order,
       sum(line_value) FILTER (is_cost) AS cost_on_order,
       sum(line_value) FILTER (NOT is_cost) AS retail_on_order
FROM parts
GROUP BY ALL
