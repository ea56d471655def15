"""vetting: data-validation and data-quality jobs written for Apache Spark.

The package checks tables the way a data team checks a warehouse load or a
migration: NULL profiles, duplicate keys, set reconciliation of two tables,
file-against-file comparison, rule-driven validation suites, declarative
constraints, feature preparation with isolation-forest anomaly flags, and the
processing of captured dashboard page loads and crosstab pages.

Every operator takes and returns lazy Spark DataFrames, so the same check runs
on a sample file on a laptop and on a warehouse-sized table on a cluster.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python tasks need no installed copy of it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
