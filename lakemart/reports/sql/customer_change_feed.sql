SELECT customer_id, customer_src_id, source_system, start_dt AS changed_on,
    lag(customer_city) OVER w AS old_city, customer_city AS new_city,
    lag([customer_country, customer_city]) OVER w
        IS DISTINCT FROM [customer_country, customer_city] AS moved,
    lag([customer_email, customer_phone_number]) OVER w
        IS DISTINCT FROM [customer_email, customer_phone_number] AS contact_changed,
    lag([customer_firstname, customer_lastname]) OVER w
        IS DISTINCT FROM [customer_firstname, customer_lastname] AS name_changed
FROM ce_customers_scd
WINDOW w AS (
    PARTITION BY customer_src_id, source_system, source_entity ORDER BY start_dt, customer_id)
QUALIFY row_number() OVER w > 1
