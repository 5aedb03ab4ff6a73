"""Varloom annotates genetic variants on Apache Spark.

``functions`` and ``operators`` provide column expressions and DataFrame transformations;
``sources`` and ``sinks`` provide readers and writers. Jobs built on them are in ``plans`` (the
annotation pipeline and its maintenance), ``quality``, ``analysis``, ``learning`` and ``streaming``.
The optional ``llm`` package prepares text corpora.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's code by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
