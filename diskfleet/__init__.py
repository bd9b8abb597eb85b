"""Drive-fleet reliability analytics on Spark.

Reads daily hard-drive records (as delivered in quarterly archives of CSV day
files, or as columnar tables), classifies drive models into brands, and builds
the daily and yearly failure reports plus reliability, data-quality and
streaming views over the same records. Every transform is a DataFrame function;
I/O lives in ``sources`` and ``sinks``; end-to-end jobs live in ``plans``.
"""

import sys

from pyspark import cloudpickle

from diskfleet.session import build_session, work_dir

# Executors run library functions inside mapInPandas, applyInPandas and
# pandas UDFs. Pickling the package by value ships that code with each job,
# so tasks work on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "work_dir"]
