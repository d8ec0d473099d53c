"""Post-discharge readmission and mortality analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from aftercare.settings import Settings
from aftercare.sources.lake import Lake

__all__ = ["Lake", "Settings"]

# Pickle the NumPy helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
