SELECT request_id, length(asked)::INTEGER AS question_chars, screening AS verdict
FROM ${guarded_requests}
