"""Whole jobs: the batch load, the report run and the partitioned table layout."""
