-- The valid sales of both feeds, cleaned, with their row hashes.
WITH renamed AS (
    SELECT * RENAME (
        unit_cost AS product_unit_cost, unit_price AS product_unit_price,
        payment_method AS transaction_payment_method, sales_channel AS transaction_sales_channel,
        storebranch_id AS store_branch_id, storebranch_state AS store_branch_state,
        storebranch_city AS store_branch_city,
        storebranch_phone_number AS store_branch_phone_number,
        storebranch_operating_days AS store_branch_operating_days,
        storebranch_operating_hours AS store_branch_operating_hours,
        shipped_date AS shipped_dt, delivery_date AS delivery_dt)
    FROM ${judged_sales}
    WHERE verdict = 'valid'
), cleaned AS (
    SELECT source_system, source_entity, src_id, batch_id, load_type, staged_at::DATE AS load_day,
        trim(COLUMNS('^(customer|product|transaction|employee|supplier|shipping)_id$'), ' '),
        nullif(trim(COLUMNS('^store_branch_(id|operating_.*)$'), ' '), ''),
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(
            trim(COLUMNS('(firstname|lastname|_name|category|title|payment_method|channel)$'), ' '),
            '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]*')], ''),
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(
            nullif(trim(COLUMNS(
                '(country|city|state|contact|location|shipping_method|carrier|status)$'), ' '), ''),
            '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]*')], ''),
        lower(nullif(trim(COLUMNS('_email$'), ' '), '')),
        nullif(regexp_replace(COLUMNS('_number$'), '[^0-9+]', '', 'g'), ''),
        coalesce(try_cast(regexp_replace(COLUMNS('(cost|price|salary)$'), '[^0-9.]', '', 'g')
            AS DECIMAL(12, 2)), 0),
        try_cast(regexp_replace(regexp_extract(COLUMNS('^(shipped|delivery)_dt$'),
            '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'), '^0000.*', '') AS DATE),
        try_cast(regexp_replace(warranty_period_months, '[^0-9]', '', 'g') AS INTEGER)
            AS product_warranty_period,
        upper(trim(currency_paid, ' ')) AS transaction_currency_paid,
        day AS transaction_dt,
        quantity AS transaction_quantity_sold,
        discount::DECIMAL(5, 2) AS transaction_discount_pct,
        amount AS transaction_sale_amount
    FROM renamed
)
SELECT *,
    md5(concat(customer_firstname, customer_lastname, customer_email, customer_country,
        customer_city, customer_phone_number, customer_id)) AS customer_row_hash,
    md5(concat(employee_firstname, employee_id, employee_lastname, employee_title, employee_email,
        employee_phone_number, employee_salary, store_branch_id)) AS employee_row_hash
FROM cleaned
