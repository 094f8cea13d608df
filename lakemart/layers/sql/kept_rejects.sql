-- The first invalid raw row of each transaction id.
SELECT * FROM ${judged_sales}
WHERE verdict = 'invalid'
QUALIFY src_id = min(src_id) OVER (PARTITION BY source_system, trim(transaction_id, ' '))
