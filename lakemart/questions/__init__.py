"""Batch text-to-SQL processing of natural language questions and model-generated SQL.

Three guardrails apply: the question is screened before it reaches the model, the generated SQL is
validated, and accepted SQL runs in a sandbox with read-only access to the allowed tables. A
request may be logged more than once, so every job in this package deduplicates requests.
"""
