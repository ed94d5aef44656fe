"""hirelens: Spark jobs for evaluating a resume-to-job scoring service on hiring history.

The library selects candidate-job pairs from recruiting tables, cleans job text,
extracts CV text from a download log or live fetches, builds nested scoring
requests, calls a user-supplied scorer and turns its replies into score tables,
audits and reports.  Every operator is a plain ``DataFrame -> DataFrame`` or
``Column -> Column`` function; jobs in ``hirelens.plans`` and
``hirelens.streaming`` bind them to table folders.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]


def _ship_by_value() -> None:
    # Tasks unpickle this package's UDFs and partition functions from their
    # code, so executors need no installed copy of it.
    from pyspark import cloudpickle
    import sys
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
