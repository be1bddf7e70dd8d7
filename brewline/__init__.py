"""Sales, demand, maintenance and assistant analytics for a coffee chain, built on PySpark.

``functions`` contains column expressions, ``operators`` generic DataFrame transforms, ``sources``
readers and writers, ``plans`` the business queries and batch jobs, and ``streaming`` the jobs
that update tables incrementally as files arrive.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run inside tasks by value, so executors need only
# PySpark's own dependencies and not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
