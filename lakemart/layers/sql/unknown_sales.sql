-- The staged sales that the core doesn't have yet.
SELECT * FROM ${staged_sales} s
ANTI JOIN ce_transactions t
    ON (t.transaction_src_id, t.source_system, t.source_entity)
        = (s.transaction_id, s.source_system, s.source_entity)
