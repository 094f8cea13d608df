-- Without raw_data, whose JSON can be spelled in many ways.
SELECT source_system, src_id, 'src.sales_' || lower(source_system) AS source_table, reject_reason
FROM ${kept_rejects}
