"""Flood forecasting for tide gauges on Apache Spark.

Uses a station's recent readings to estimate the probability that the water level exceeds its flood
threshold in the coming days. The packages are layered in this order: ``functions``
(columns), ``operators`` (DataFrames), ``sources`` (files and tables), ``learning`` (models),
``plans`` and ``streaming`` (jobs) and ``queries`` (reports over a directory of tables).
"""

from surgeline.options import TrainingOptions
from surgeline.session import build_session

__all__ = ["TrainingOptions", "build_session"]
