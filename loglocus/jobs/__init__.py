"""Batch jobs: DataFrame transformations, and classes that persist results between runs."""
