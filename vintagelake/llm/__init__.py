"""Operators that turn web pages, documents and conversations into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
null text is treated as empty, a null ``doc_id`` sorts first, every input row produces an output row,
empty input produces empty output, and other columns are ignored or passed through, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
