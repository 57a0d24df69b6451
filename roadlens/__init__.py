"""roadlens: Spark-native traffic-violation analytics and camera-evidence review.

The package is a set of DataFrame -> DataFrame operators (``operators``),
Column -> Column expressions (``functions``), readers and writers
(``sources``), multi-step batch pipelines (``plans``), Structured Streaming
pipelines (``streaming``) and table-folder entry points (``jobs``) that read
the standard input tables from one folder and run a pipeline over them.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to
    executors, so the few steps that run Python there (crops, plate reads,
    file writes) work on workers that do not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
