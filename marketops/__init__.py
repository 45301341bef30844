"""marketops: market time-series and operations analytics as Spark DataFrame jobs.

Two families of work share one library:

* market series (``symbol``, ``ts`` daily bars): returns, moving averages,
  recursive indicators, risk and performance figures, rule-based scores and an
  MLlib price forecast, computed for every symbol of a table at once;
* operational exports (application log, network log, client list, payments):
  profiling, cleaning with quarantine, stored tables and views, traffic,
  top-k, payment and heatmap summaries, in batch and as streams.

Operators are plain functions ``DataFrame -> DataFrame`` (``operators``);
jobs that read a data folder and return a result live in ``plans`` and
``streaming``.
"""

__version__ = "0.1.0"
