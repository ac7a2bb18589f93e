"""Whole jobs: the report run, incremental maintenance and query entry points."""
