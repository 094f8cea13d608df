"""Retail business logic for each warehouse layer, as DataFrame transformations.

These functions do not write data; `lakemart.plans` handles persistence.
"""
