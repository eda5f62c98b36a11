"""Operators that turn a text corpus into training data for language models.

Input documents have `doc_id` and `text` columns. All operators treat null text as an empty
string, sort null ids last and return an empty result for empty input. Extra columns never
affect an operator, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors can run the batch functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
