"""Operators that turn a table of documents into training data for language models.

A document is a row with an integer `doc_id` and a `text`; some operators also read its `lang` and
`source`. Nothing else in the library depends on this package.

Operators process texts of any length without truncation. Extra columns may have any name: reports
drop them, and functions that return documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
