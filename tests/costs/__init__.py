"""Tests for the shuffle, sort and materialization costs of the jobs."""
