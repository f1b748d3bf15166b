"""shelfline: Spark jobs that turn crawled shop-listing feeds into clean, keyed store and product tables.

The package is a set of DataFrame -> DataFrame functions. Nothing here collects rows to the driver
except small summaries (counts, violation samples). Layout:

- ``functions``: column expressions (text cleaning, lenient and strict number and timestamp parsing).
- ``sources``: feed file scans (JSON, CSV), table versions, CSV / JDBC / clustered exports.
- ``operators``: deduplication, normalisation, constraint checks, merges, reports, profiles, graph work.
- ``plans``: end-to-end loads (one day, parent then child, a replay of many days).
- ``streaming``: Structured Streaming jobs over a landing folder.
- ``jobs``: one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's Python functions (the few grouped-pandas steps) to workers by value.

    Workers then need pandas and PySpark but not this package installed, so the jobs run on a
    cluster whose executors only have the standard PySpark environment.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
