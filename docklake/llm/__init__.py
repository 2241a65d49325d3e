"""Prepare a text corpus for language model training: filter, deduplicate, mix and pack.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Per-document operators return the same
rows with additional columns, overwriting any existing columns of the same name. :mod:`docklake.llm.queries` runs each
operator on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so that it ships with the tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
