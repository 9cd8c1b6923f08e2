"""Batch operators: ``DataFrame -> DataFrame`` transformations keyed by store."""
