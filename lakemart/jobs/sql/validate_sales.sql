SELECT source_system, src_id, verdict, reject_reason FROM ${judged_sales}
