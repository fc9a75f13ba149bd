"""Product analytics for free-to-play games, on Spark.

``sources`` loads and stores the event log, ``operators`` turns DataFrames of events into
reports, ``streaming`` updates tables incrementally as events arrive, ``functions`` holds shared
column expressions, and ``plans`` combines them into jobs over a folder of tables.
"""

__version__ = "0.1.0"
