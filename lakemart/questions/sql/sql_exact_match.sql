SELECT request_id,
    rtrim(trim(regexp_replace(lower(sql_text), '[\s\v\x85\p{Z}]+', ' ', 'g'), ' '), ';')
        AS generated_norm,
    rtrim(trim(regexp_replace(lower(gold_sql), '[\s\v\x85\p{Z}]+', ' ', 'g'), ' '), ';')
        AS gold_norm,
    generated_norm = gold_norm AS exact_match
FROM ${guarded_requests} WHERE gold_sql IS NOT NULL
