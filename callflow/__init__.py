"""callflow: telecom and event-data jobs on Spark DataFrames.

Batch and streaming jobs that decode raw feeds (fixed-width billing records,
delimited files, access logs, JSON upsert messages) into tables, compute traffic
KPIs and user sessions, keep keyed wide-column tables as Parquet cell tables,
analyse call graphs and train simple models.

Subpackages:

* ``sources``   -- readers and writers (line tables, file/message streams, JDBC, sinks)
* ``functions`` -- reusable column expressions (hashes, byte counters, time helpers)
* ``operators`` -- DataFrame -> DataFrame transforms, one module per domain
* ``plans``     -- whole jobs over a folder of tables: ``job(spark, base_dir)``
* ``streaming`` -- Structured Streaming forms of the jobs
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value, so Python code that runs on
    executors (the ordered change fold, per-partition connections) needs no install there."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
