"""logsieve: build-log analytics on Spark.

Turns continuous-integration build logs into events, trains and applies a
naive Bayes error-line classifier, deduplicates errors in event-time windows,
picks each build's root-cause line, clusters similar failures and reports on
build results, defects and durations.

Every job is a function from DataFrames (or table paths) to a lazy DataFrame,
so Catalyst sees the whole plan.
"""

__version__ = "0.1.0"
