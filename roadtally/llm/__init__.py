"""Operators that turn crawled documents into training data: filter, deduplicate, redact, mix and pack.

Document operators require the columns ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, they preserve all input rows and columns, and their output columns overwrite any
with the same names. A **word** is a maximal run of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
