-- Without the split, which is random.
SELECT DISTINCT request_id,
    E'### Instructions:\nWrite one SQL query.\n\n### Input:\nRetail core tables.\n\nQuestion: '
        || question || E'\n\n### Response:\n' || gold_sql || '</s>' AS example_text
FROM sql_requests WHERE example_text IS NOT NULL
