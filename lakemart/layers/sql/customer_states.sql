-- What each staged sale says about its customer, in the form that next_versions takes.
SELECT src_id, load_type,
    struct_pack(customer_src_id := customer_id, source_system, source_entity) AS member,
    struct_pack(
        customer_firstname := coalesce(customer_firstname, 'n. a.'),
        customer_lastname := coalesce(customer_lastname, 'n. a.'),
        customer_country := coalesce(customer_country, 'n. a.'),
        customer_city := coalesce(customer_city, 'n. a.'),
        customer_phone_number, customer_email) AS state,
    customer_row_hash AS row_hash
FROM ${staged_sales}
