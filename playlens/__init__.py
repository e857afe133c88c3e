"""Game recommendation and usage analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so the package need not be installed on executors.
# These helpers must reference functions directly: a module-qualified call would serialize the entire module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
