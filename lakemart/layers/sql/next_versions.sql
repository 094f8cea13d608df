-- A history after a load on 2024-12-31. The including statement defines `versions` (id, member,
-- state, row_hash, start_dt, end_dt, is_active) and `incoming` (member, state, row_hash).
WITH changed AS (
    SELECT * FROM incoming i WHERE EXISTS (
        FROM versions v WHERE v.member = i.member AND v.is_active AND v.row_hash <> i.row_hash)
)
SELECT v.id, v.member, v.state, v.row_hash, v.start_dt,
    if(c.member IS NOT NULL AND v.is_active, DATE '2024-12-31', v.end_dt) AS end_dt,
    v.is_active AND c.member IS NULL AS is_active,
    if(c.member IS NOT NULL AND v.is_active, 'closed', 'kept') AS action
FROM versions v LEFT JOIN changed c ON c.member = v.member
WHERE c.member IS NULL OR v.start_dt <> DATE '2024-12-31'
UNION ALL
SELECT v.id, c.member, c.state, c.row_hash, DATE '2024-12-31', DATE '9999-12-31', true,
    if(v.member IS NULL, 'inserted', 'overwritten')
FROM changed c LEFT JOIN versions v ON v.member = c.member AND v.start_dt = DATE '2024-12-31'
UNION ALL
SELECT NULL, member, state, row_hash, DATE '1900-01-01', DATE '9999-12-31', true, 'inserted'
FROM incoming ANTI JOIN versions USING (member)
