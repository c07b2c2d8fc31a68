"""Order analytics on Spark: checks, de-duplication, a star schema and reports for food-delivery orders.

Subpackages: ``sources`` (readers and CSV), ``functions`` (column
expressions), ``operators`` (DataFrame operators), ``plans`` (reports and
runnable jobs) and ``streaming`` (Structured Streaming jobs).
"""
