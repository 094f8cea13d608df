WITH deliveries AS (
    SELECT source_system, trim(transaction_id, ' ') AS id, batch_id, src_id,
        [*COLUMNS(* EXCLUDE (src_id, batch_id, load_type, batch_dt, staged_at, source_file,
            src_insert_dt, src_filename))] AS content
    FROM ${raw_sales}
)
SELECT source_system, id AS transaction_id, count(*) AS copies, count(DISTINCT batch_id) AS batches,
    count(DISTINCT content) AS variants, min(src_id) AS first_src_id
FROM deliveries WHERE id <> '' GROUP BY ALL HAVING count(*) > 1
