"""Batch jobs that validate inputs, run plans and commit the results."""
