"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame and an output directory, and returns a configured writer. Pass
it to ``runner.run_available_now``, or set a trigger and call ``start()``. The checkpoint is stored
in the output directory, so a restarted job resumes without losing or duplicating rows.
"""
