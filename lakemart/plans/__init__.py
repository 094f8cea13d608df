"""Load orchestration: the steps that populate each table, their order, and failure recovery."""
