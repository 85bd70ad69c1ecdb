"""Process analytics on Apache Spark: enrich an event log and find the factors associated with an outcome."""

import sys

from pyspark import cloudpickle

from caseflow.log import EnrichedLog, LogSpec, ProcessLog, bind_log

__all__ = ["EnrichedLog", "LogSpec", "ProcessLog", "bind_log"]

# Pickle the NumPy kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
