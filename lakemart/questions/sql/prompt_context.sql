SELECT DISTINCT request_id,
    if(len(history) > 0, E'\n-- Recent context (for reference only):\n' || array_to_string([
        CASE message.role
            WHEN 'user' THEN concat('-- Previous question: ', message.content, E'\n')
            WHEN 'assistant' THEN concat('-- Previous SQL: ', message.content, E'\n')
            ELSE '' END
        FOR message IN history[greatest(len(history) - 3, 1):]], ''), '') AS history_text,
    ((length(history_text) + coalesce(length(question), 0)) // 4)::INTEGER AS token_estimate
FROM sql_requests
