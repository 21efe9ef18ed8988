"""monthline: turn long-format monthly fact tables into calendar-complete series
and diagnose them, all as Spark DataFrame jobs.

Layout:
    functions/  Column-level helpers (text stripping, comparison keys, measure parsing, dates).
    sources/    Reading and writing tables and series folders.
    operators/  DataFrame -> DataFrame building blocks (cleaning, audits, series, diagnostics).
    plans/      Named jobs over a folder of input tables, composed from the operators.
    streaming/  Structured Streaming jobs for files that keep arriving.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Pandas UDFs and grouped-map functions defined here travel to the Python
# workers by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
