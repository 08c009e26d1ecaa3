"""Text corpus preparation for LLM training. See this package's ``README.md`` for the operators."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
