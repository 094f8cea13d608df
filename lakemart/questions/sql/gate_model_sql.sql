SELECT request_id, gating AS verdict, has_forbidden_word FROM ${guarded_requests}
