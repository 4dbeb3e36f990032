"""storepulse: real-time shop metrics on Spark.

App logs and the shop database's change log become a daily-active-device
(DAU) table and an order table; reports read from both.  Every operator is
a ``DataFrame -> DataFrame`` function built from Spark's own functions, so
the same code serves batch backfills and Structured Streaming jobs.
"""

__version__ = "0.1.0"
