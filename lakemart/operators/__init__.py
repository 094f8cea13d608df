"""Generic DataFrame transformations with no retail-specific logic.

They retain parallelism under data skew, when one key accounts for a large share of the rows.
"""
