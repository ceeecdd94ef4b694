"""DataFrame-to-DataFrame transformations.

To avoid data skew from high-volume gauges, raw readings are only grouped by station *and* day or
time, with map-side aggregation. Windows partitioned by station alone run on daily rows, so their
size is bounded (36,525 rows per century) regardless of how often the gauge reports.
"""
