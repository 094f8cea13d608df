"""Tests for lakemart. TEST_DATA_DIR points to the folder containing the sample tables."""
