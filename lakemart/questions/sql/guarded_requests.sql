-- Each distinct request with its stripped question, its statement and the guards' verdicts.
WITH texts AS (
    SELECT DISTINCT *,
        regexp_replace(coalesce(question, ''), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
            AS asked,
        regexp_replace(
            list_reduce(
                [E'\n---', E'\n###', E'\nQuestion:', E'\n\n\n', '### Input', '### SQL', ';'],
                lambda kept, ending: split_part(kept, ending, 1),
                replace(regexp_replace(coalesce(reply, ''), '```sql[\s\v\x85\p{Z}]*', '', 'gi'),
                    '```', '')),
            '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS sql_text
    FROM sql_requests
), words AS (
    SELECT *, 'drop|insert|update|delete|truncate|exec|execute|alter|create|replace|grant|revoke'
        AS forbidden
    FROM texts
)
SELECT *,
    CASE WHEN asked = '' THEN 'empty' WHEN length(asked) > 500 THEN 'too_long'
        WHEN contains(asked, '--') OR regexp_matches(asked, '/\*.*\*/') OR regexp_matches(asked,
            ';[\s\v\x85\p{Z}]*(drop|delete|truncate|update|insert|alter|create)', 'i')
        THEN 'disallowed' ELSE 'ok' END AS screening,
    CASE WHEN sql_text = '' THEN 'empty' WHEN sql_text NOT ILIKE 'select%' THEN 'not_select'
        WHEN regexp_matches(lower(sql_text), forbidden) THEN 'forbidden' ELSE 'ok' END AS gating,
    regexp_matches(lower(sql_text), '\b(' || forbidden || ')\b') AS has_forbidden_word
FROM words
