"""Boosted tree training with MLlib, and scoring from a portable model format."""
