"""Spark-native trip lake: land published trip files, conform them to a typed
trusted table enriched with zones, check data-quality rules, and publish
monthly marts and reports, all as DataFrame operators on stock Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in executor Python workers (pandas UDFs, mapInPandas
# steps) are shipped with the task by value, so executors need no copy of this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
