"""Batch jobs that read inputs, compose operators and write results."""
