-- The stored customer history in the form that next_versions takes.
SELECT customer_id AS id, struct_pack(customer_src_id, source_system, source_entity) AS member,
    struct_pack(customer_firstname, customer_lastname, customer_country, customer_city,
        customer_phone_number, customer_email) AS state,
    customer_row_hash AS row_hash, start_dt, end_dt, is_active
FROM ce_customers_scd
