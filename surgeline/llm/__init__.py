"""Operators that turn a web-scale text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless its docstring says otherwise,
an operator returns every input row with result columns appended. Existing columns pass through,
unless a result column with the same name replaces them. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
