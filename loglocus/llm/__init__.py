"""Operators that turn web pages and documents into training data for language models.

Nothing else in the library imports this package. :mod:`loglocus.llm.queries` applies each operator
to a directory of tables. See this package's ``README.md`` for a description of the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
