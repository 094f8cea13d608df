WITH versions AS ${all_versions}, bookings AS (
    SELECT transaction_id, transaction_dt, unnest(['customer', 'employee']) AS entity,
        unnest([customer_id, employee_id]) AS booked_id
    FROM ce_transactions
)
SELECT transaction_id, b.entity, transaction_dt, booked_id,
    coalesce(last(held.id ORDER BY held.start_dt, held.id), -1) AS expected_id
FROM bookings b
JOIN versions booked ON booked.entity = b.entity AND booked.id = nullif(booked_id, -1)
LEFT JOIN versions held ON (held.entity, held.member_src_id, held.source_system, held.source_entity)
        = (booked.entity, booked.member_src_id, booked.source_system, booked.source_entity)
    AND held.start_dt <= transaction_dt AND transaction_dt < held.end_dt
GROUP BY ALL HAVING expected_id <> booked_id
