"""gridlens: electricity-market analytics as Spark DataFrame jobs.

Layers:

* ``gridlens.sources``   -- typed readers for market tables and landed files.
* ``gridlens.functions`` -- column expressions: calendars, rounding, text rules.
* ``gridlens.operators`` -- DataFrame -> DataFrame building blocks (prices,
  outages, notices, flexibility, build-out, retail plans, archives).
* ``gridlens.plans``     -- report queries and jobs that bind sources to
  operators with report parameters; each takes ``(spark, base_dir)``.
* ``gridlens.streaming`` -- incremental, idempotent archive ingestion.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
