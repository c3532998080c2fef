"""tempora: event-time analytics on Spark.

Windowed metrics, top-N rankings, running state, interval and rule-driven
joins, late-data handling, changelog output and event-sequence detection,
written as functions that take and return Spark DataFrames.
"""

__version__ = "0.1.0"
