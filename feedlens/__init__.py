"""Metrics, experiments and forecasts on Spark for an app with a news feed and a messenger.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations,
``sources`` reads and writes tables, ``plans`` and ``streaming`` define the scheduled jobs, and
``queries`` runs each analysis with its default settings on a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so this package does not have to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
