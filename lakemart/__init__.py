"""A retail data warehouse on Spark that builds a star schema and reports from raw sales feeds."""
