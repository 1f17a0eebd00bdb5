"""A PySpark lakehouse for opinion polls: land, load, curate, publish and analyse surveys."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few Python functions that run on executors by value, so this package does not need
# to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
