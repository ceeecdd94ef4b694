"""Tests for the surgeline library."""
