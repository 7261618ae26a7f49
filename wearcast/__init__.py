"""Predictive maintenance for vehicle fleets on Apache Spark.

``wearcast.plans`` contains the runnable jobs. They are built from the DataFrame operators in
``wearcast.operators``, the models in ``wearcast.models`` and the streaming pipelines in
``wearcast.streaming``, all of which can be used independently.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
