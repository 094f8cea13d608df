SELECT count(*) AS examples, min(tokens) AS min_tokens, max(tokens) AS max_tokens,
    floor(avg(tokens))::INTEGER AS avg_tokens, count(*) FILTER (tokens > 2800) AS over_2800,
    count(*) FILTER (tokens > 3056) AS over_3056
FROM (SELECT (length(example_text) // 4)::INTEGER AS tokens FROM ${training_examples})
