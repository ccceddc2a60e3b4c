"""workplan: workload planning and timesheet analytics on Apache Spark.

Plan workbooks arrive as decoded sheet cells. The library turns them into
typed tasks, spreads each task's hours over its working days for every
assignee, assembles per-request timesheets, reports who is planned above a
daily limit, and rebuilds login session state from an access log. Every step
is a plain DataFrame function so that jobs compose with ``DataFrame.transform``
and Catalyst plans them end to end.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value inside Python UDFs.

    Executors then need no copy of the package on their path: the closures
    they receive carry the code they run.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
