"""Scalar Column-to-Column helpers composed of built-in Spark expressions."""
