-- Every raw row with its numbers and date as read, its faults and its verdict.
WITH readings AS (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND transaction_date NOT LIKE '0000%'
            THEN try_cast(transaction_date AS DATE) END AS day,
        try_cast(regexp_replace(quantity_sold, '[^0-9]', '', 'g') AS INTEGER) AS quantity,
        try_cast(regexp_replace(sales_amount, '[^0-9.]', '', 'g') AS DECIMAL(12, 2)) AS amount,
        CASE WHEN regexp_matches(discount_applied, '[0-9.]')
            THEN try_cast(regexp_replace(discount_applied, '[^0-9.]', '', 'g') AS DECIMAL(12, 2))
            ELSE 0 END AS discount
    FROM ${raw_sales}
), checked AS (
    SELECT *, list_filter([
        CASE WHEN coalesce(trim(customer_id, ' '), '') = ''
            THEN {rule: 'customer_id', reason: 'NULL/EMPTY customer_id'} END,
        CASE WHEN coalesce(trim(product_id, ' '), '') = ''
            THEN {rule: 'product_id', reason: 'NULL/EMPTY product_id'} END,
        CASE WHEN coalesce(trim(transaction_id, ' '), '') = ''
            THEN {rule: 'transaction_id', reason: 'NULL/EMPTY transaction_id'} END,
        CASE WHEN day IS NULL THEN {
            rule: 'transaction_date',
            reason: 'INVALID transaction_date: ' || coalesce(transaction_date, 'NULL')} END,
        CASE WHEN coalesce(quantity, 0) = 0
            THEN {rule: 'quantity_sold', reason: 'quantity_sold must be > 0'} END,
        CASE WHEN coalesce(amount, 0) = 0
            THEN {rule: 'sales_amount', reason: 'sales_amount must be > 0'} END,
        CASE WHEN discount IS NULL OR discount > 100
            THEN {rule: 'discount_applied', reason: 'discount_applied out of range (0–100)'} END
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM readings
)
SELECT *,
    CASE WHEN len(faults) > 0
        THEN array_to_string([fault.reason FOR fault IN faults], ' | ') END AS reject_reason,
    CASE
        WHEN len(faults) > 0 THEN 'invalid'
        WHEN src_id = min(src_id) FILTER (len(faults) = 0)
            OVER (PARTITION BY source_system, trim(transaction_id, ' ')) THEN 'valid'
        ELSE 'duplicate'
    END AS verdict
FROM checked
