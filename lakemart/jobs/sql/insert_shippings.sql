-- The id of a new shipping option is open, and null here.
SELECT shipping_id, shipping_src_id, source_system, source_entity, shipping_method,
    shipping_carrier, 'kept' AS action
FROM ce_shippings
UNION ALL
SELECT NULL, shipping_id, source_system, source_entity, coalesce(shipping_method, 'n. a.'),
    coalesce(shipping_carrier, 'n. a.'), 'inserted'
FROM ${ranked_sales} s
ANTI JOIN ce_shippings c ON (c.shipping_src_id, c.source_system, c.source_entity)
    = (s.shipping_id, s.source_system, s.source_entity)
WHERE last_of_shipping
