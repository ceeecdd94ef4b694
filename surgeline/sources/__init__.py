"""Readers and writers: schemas, CSV files, stored tables and model bundles."""
