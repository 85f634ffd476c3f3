"""Market-wide equity analytics on Spark.

Raw price, statement, monthly-revenue and company-list feeds become typed
tables; technical indicators, fundamentals, valuation and report inputs are
computed for every symbol at once as lazy DataFrame transformations.

Layout:

* ``equitas.sources``   -- declared schemas, table readers, response parsers, sinks
* ``equitas.functions`` -- column expressions (number parsing, rounding, labels, text)
* ``equitas.operators`` -- DataFrame -> DataFrame building blocks
* ``equitas.plans``     -- end-to-end jobs taking ``(spark, data_dir)``
* ``equitas.streaming`` -- incremental and streaming maintenance of stored tables
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Ship the package's Python functions (grouped Arrow passes, vectorised
# helpers) to the Python workers by value, so executors need not have the
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
